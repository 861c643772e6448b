WITH marked AS (
    SELECT *, date_diff('second', lag(moment) OVER (PARTITION BY host ORDER BY moment), moment) > 86400 AS after_pause
    FROM sound_captures
)
SELECT host, min(capture_time) AS start_time, max(capture_time) AS end_time,
       date_diff('second', min(moment), max(moment)) AS span_seconds,
       count(DISTINCT capture_time || url_origin) AS captures, count(DISTINCT page) AS pages
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY host ORDER BY moment) AS visit FROM marked)
GROUP BY host, visit
