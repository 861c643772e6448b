WITH marked AS (
    SELECT *, digest IS DISTINCT FROM lag(digest) OVER (PARTITION BY page ORDER BY capture_time) AS is_new
    FROM page_sightings
), runs AS (
    SELECT page, version_no, digest, min(capture_time) AS first_time, max(capture_time) AS last_time,
           count(*) AS sightings
    FROM (SELECT *, (count_if(is_new) OVER (PARTITION BY page ORDER BY capture_time))::BIGINT AS version_no FROM marked)
    GROUP BY ALL
)
SELECT * EXCLUDE (sightings), lead(first_time) OVER (PARTITION BY page ORDER BY version_no) AS replaced_time, sightings
FROM runs
