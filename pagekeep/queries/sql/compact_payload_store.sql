SELECT sha256(content) AS body_sha256, octet_length(content) AS body_bytes, count(*) AS files,
       first(file_path ORDER BY stored_at, file_path) AS first_path, body_bytes * (files - 1) AS saved_bytes
FROM payloads
GROUP BY content
