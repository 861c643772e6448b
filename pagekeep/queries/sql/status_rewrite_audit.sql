WITH counted AS (
    SELECT coalesce(status, '') AS status, if(outcome = 'skipped', outcome, status_line[:3]) AS written_as,
           count(*) AS row_count, count(DISTINCT $host(url_origin)) AS hosts
    FROM $converted(manifests)
    GROUP BY ALL
)
SELECT *, row_count / sum(row_count) OVER (PARTITION BY status) AS status_share,
       written_as = '200' AND status != '200' AS rewritten
FROM counted
