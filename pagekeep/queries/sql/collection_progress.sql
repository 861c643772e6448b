WITH wishes AS (
    SELECT DISTINCT collection_id, url_origin, capture_time
    FROM collections JOIN usable_links USING (collection_id) JOIN week_pairs USING (archive_link)
    WHERE lower(period_name) = 'week' OR abs(offset_seconds) <= 86400
), states AS (
    SELECT w.collection_id, url_origin, capture_time,
           CASE WHEN bool_or(m.collection_id = w.collection_id) THEN 'own'
                WHEN count(manifest_id) > 0 THEN 'elsewhere' ELSE 'pending' END AS held
    FROM wishes w LEFT JOIN sound_manifests m USING (url_origin, capture_time)
    GROUP BY ALL
)
SELECT collection_id,
       (SELECT count(DISTINCT archive_link) FROM usable_links l WHERE l.collection_id = c.collection_id) AS requests,
       count(held) AS wanted, count(*) FILTER (held = 'own') AS held_own,
       count(*) FILTER (held = 'elsewhere') AS held_elsewhere, count(*) FILTER (held = 'pending') AS pending,
       held_own / nullif(wanted, 0) AS done_share
FROM collections c LEFT JOIN states USING (collection_id)
GROUP BY c.collection_id
