WITH selected AS (
    SELECT file_name, url_origin, capture_time, file_path
    FROM listed_requests r
    JOIN sound_captures c
      ON c.host = r.host AND starts_with(c.path, r.path) AND abs(date_diff('second', r.moment, c.moment)) <= 86400
), delivered AS (
    SELECT file_name, count(*) AS files, sum(octet_length(content)) AS body_bytes,
           sha256(string_agg(sha256(content), '' ORDER BY sha256(content))) AS delivery_sha256
    FROM (SELECT DISTINCT file_name, file_path FROM selected) JOIN payloads USING (file_path)
    GROUP BY file_name
)
SELECT file_name, coalesce(asked, 0) AS requests, coalesce(found, 0) AS captures, coalesce(files, 0) AS files,
       coalesce(body_bytes, 0)::BIGINT AS body_bytes, delivery_sha256
FROM list_files
LEFT JOIN (SELECT file_name, count(*) AS asked FROM listed_requests GROUP BY file_name) USING (file_name)
LEFT JOIN (
    SELECT file_name, count(DISTINCT (url_origin, capture_time)) AS found FROM selected GROUP BY file_name
) USING (file_name)
LEFT JOIN delivered USING (file_name)
