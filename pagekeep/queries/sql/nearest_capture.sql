SELECT archive_link, url_origin, capture_time, date_diff('second', r.moment, c.moment) AS offset_seconds
FROM requests r LEFT JOIN sound_captures c ON c.page = r.page AND c.status = '200'
QUALIFY row_number() OVER (PARTITION BY archive_link ORDER BY abs(offset_seconds), capture_time, url_origin) = 1
