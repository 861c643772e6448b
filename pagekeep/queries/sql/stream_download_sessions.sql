WITH marked AS (
    SELECT *, fetched_at > lag(fetched_at) OVER (PARTITION BY manifest_id ORDER BY fetched_at) + INTERVAL 10 MINUTE
               AS after_pause
    FROM manifests
    WHERE fetched_at IS NOT NULL
)
SELECT manifest_id, min(fetched_at) AS session_start, max(fetched_at) AS session_end, count(*) AS attempts,
       count(*) FILTER ($stripped(response) = '200') AS ok_attempts
FROM (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY manifest_id ORDER BY fetched_at) AS stretch FROM marked
)
GROUP BY manifest_id, stretch
