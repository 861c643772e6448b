SELECT archive_link,
       count(DISTINCT capture_time || url_origin) FILTER (abs(offset_seconds) <= 86400) AS day_captures,
       count(DISTINCT capture_time || url_origin) AS week_captures,
       count(DISTINCT p.page) AS week_pages,
       coalesce(bool_or(p.page = r.page AND offset_seconds = 0), false) AS has_own_capture
FROM requests r LEFT JOIN week_pairs p USING (archive_link)
GROUP BY ALL
