SELECT archive_link, page, capture_time, file_path, offset_seconds
FROM week_pairs SEMI JOIN payloads USING (file_path)
WHERE status = '200'
QUALIFY row_number() OVER (PARTITION BY archive_link, page ORDER BY abs(offset_seconds), capture_time, file_path) = 1
