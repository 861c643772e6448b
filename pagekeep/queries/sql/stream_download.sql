SELECT url_origin, capture_time, count(DISTINCT archive_link) AS requests FROM day_pairs GROUP BY ALL
