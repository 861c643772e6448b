WITH own AS (
    SELECT * FROM (SELECT DISTINCT host, digest FROM sound_captures WHERE status = '200' AND digest IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY digest) <= 10
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY host) AS size FROM own
)
SELECT a.host AS host_a, b.host AS host_b, count(*) AS shared, shared / (a.size + b.size - shared) AS jaccard
FROM sized a JOIN sized b ON a.digest = b.digest AND a.host < b.host
GROUP BY a.host, b.host, a.size, b.size
HAVING shared >= 3 AND jaccard >= 0.3
