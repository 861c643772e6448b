WITH held AS (
    SELECT DISTINCT url_origin, capture_time, file_path, content
    FROM sound_manifests JOIN payloads USING (file_path)
    WHERE coalesce(status, '') NOT IN ('404', '500')
), ranked AS (
    SELECT *, row_number() OVER copies > 1 AND octet_length(content) > 0 AS is_revisit,
           first_value(url_origin) OVER copies AS first_url, first_value(capture_time) OVER copies AS first_time
    FROM held
    WINDOW copies AS (PARTITION BY content ORDER BY capture_time, url_origin, file_path)
)
SELECT url_origin, capture_time, file_path, if(is_revisit, 'revisit', 'response') AS warc_type,
       sha256(content) AS body_sha256, if(is_revisit, 0, octet_length(content)) AS stored_bytes,
       if(is_revisit, first_url, NULL) AS refers_to_url, if(is_revisit, first_time, NULL) AS refers_to_time
FROM ranked
