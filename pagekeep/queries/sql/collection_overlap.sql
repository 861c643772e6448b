WITH harvests AS (
    SELECT *, count(*) OVER (PARTITION BY collection_id) AS size
    FROM (SELECT DISTINCT collection_id, url_origin, capture_time FROM usable_links JOIN day_pairs USING (archive_link))
)
SELECT a.collection_id AS collection_a, b.collection_id AS collection_b, count(*) AS shared,
       a.size AS captures_a, b.size AS captures_b, shared / (a.size + b.size - shared) AS jaccard
FROM harvests a JOIN harvests b USING (url_origin, capture_time)
WHERE a.collection_id < b.collection_id
GROUP BY a.collection_id, b.collection_id, a.size, b.size
