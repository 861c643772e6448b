WITH states AS (
    SELECT host, page, capture_time[:4]::INT AS capture_year, arg_max(digest, capture_time) AS digest
    FROM page_sightings
    GROUP BY ALL
), years AS (
    SELECT host, capture_year, lag(capture_year) OVER (PARTITION BY host ORDER BY capture_year) AS previous_year
    FROM (SELECT DISTINCT host, capture_year FROM states)
    QUALIFY previous_year IS NOT NULL
), compared AS (
    SELECT y.*, page, max(digest) FILTER (s.capture_year = y.capture_year) AS now,
           max(digest) FILTER (s.capture_year = y.previous_year) AS earlier
    FROM years y JOIN states s USING (host)
    GROUP BY ALL
)
SELECT host, capture_year, previous_year, count(now) FILTER (earlier IS NULL) AS added,
       count(earlier) FILTER (now IS NULL) AS dropped, count(*) FILTER (now != earlier) AS changed,
       count(*) FILTER (now = earlier) AS unchanged
FROM compared
GROUP BY ALL
