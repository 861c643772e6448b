WITH windows AS (
    SELECT $host(url_origin) AS host, $stripped(response) AS status,
           to_timestamp((floor(epoch(fetched_at) / 900) - unnest(range(4))) * 900) AS window_start
    FROM manifests
)
SELECT host, window_start, count(*) AS attempts,
       count(*) FILTER (regexp_full_match(status, '429|5[0-9]{2}')) AS failures
FROM windows
WHERE host IS NOT NULL AND window_start IS NOT NULL
GROUP BY ALL
HAVING attempts >= 5 AND 2 * failures >= attempts
