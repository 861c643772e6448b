SELECT strftime(moment, '%Y%m') AS month, count(*) AS index_rows, count(content) AS rows_with_file,
       count(file_path) - count(content) AS rows_lacking_file,
       coalesce(sum(octet_length(content)), 0)::BIGINT AS body_bytes
FROM sound_captures LEFT JOIN payloads USING (file_path)
GROUP BY 1
