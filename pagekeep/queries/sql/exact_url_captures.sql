SELECT archive_link, url_origin, capture_time, count(*) AS index_rows, offset_seconds
FROM week_pairs
WHERE page = request_page
GROUP BY ALL
