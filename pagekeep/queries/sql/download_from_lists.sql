SELECT DISTINCT url_origin, capture_time, url_archive, response, file_path, octet_length(content) AS bytes_saved
FROM listed_requests r
JOIN sound_captures c
  ON c.host = r.host AND starts_with(c.path, r.path) AND abs(date_diff('second', r.moment, c.moment)) <= 86400
LEFT JOIN payloads USING (file_path)
