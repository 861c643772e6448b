SELECT url_origin, capture_time, count(DISTINCT manifest_id) AS attempts, max(fetched_at) AS last_fetched_at,
       first(status ORDER BY fetched_at DESC NULLS LAST, status DESC NULLS LAST) AS last_status
FROM sound_manifests LEFT JOIN payloads USING (file_path)
GROUP BY ALL
HAVING count(*) FILTER (status = '404' OR (status IS DISTINCT FROM '500' AND content IS NOT NULL)) = 0
