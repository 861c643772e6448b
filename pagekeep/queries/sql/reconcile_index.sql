WITH noted AS (
    SELECT url_origin, capture_time, list(DISTINCT status ORDER BY status) FILTER (status != '') AS ours
    FROM sound_manifests GROUP BY ALL
), listed AS (
    SELECT url_origin, capture_time, list(DISTINCT status ORDER BY status) FILTER (status != '') AS theirs,
           count(*) AS n
    FROM sound_captures GROUP BY ALL
)
SELECT url_origin, capture_time,
       CASE WHEN n IS NULL THEN 'withdrawn' WHEN NOT list_has_any(ours, theirs) THEN 'status_differs' END AS issue,
       coalesce(array_to_string(ours, ','), '') AS manifest_statuses,
       coalesce(array_to_string(theirs, ','), '') AS index_statuses
FROM noted LEFT JOIN listed USING (url_origin, capture_time)
WHERE issue IS NOT NULL
