SELECT page, min(capture_time) OVER history AS first_time, capture_time AS last_time, status AS last_status,
       digest AS last_digest, count(*) OVER history AS index_rows
FROM sound_captures
WINDOW history AS (PARTITION BY page)
QUALIFY row_number() OVER (history ORDER BY moment DESC, indexed_at DESC, status NULLS LAST, digest NULLS LAST) = 1
