SELECT collection_id, capture_year, row_number() OVER (stratum ORDER BY sha256('review:' || file_path)) AS draw_no,
       file_path, count(*) OVER stratum AS candidates
FROM (
    SELECT DISTINCT collection_id, year(moment)::INT AS capture_year, file_path
    FROM sound_manifests SEMI JOIN payloads USING (file_path)
    WHERE status = '200' AND collection_id IS NOT NULL
)
WINDOW stratum AS (PARTITION BY collection_id, capture_year)
QUALIFY draw_no <= 10
