WITH served AS (
    SELECT page, min(moment) AS first_ok, max(moment) AS last_ok FROM sound_captures WHERE status = '200' GROUP BY page
)
SELECT page, $digits(first_ok) AS first_ok_time, $digits(last_ok) AS last_ok_time,
       min(capture_time) AS first_missing_time, count(DISTINCT capture_time) AS misses,
       date_diff('second', first_ok, last_ok) // 86400 AS days_alive
FROM served JOIN sound_captures USING (page)
WHERE status = '404' AND moment > last_ok
GROUP BY page, first_ok, last_ok
