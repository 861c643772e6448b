SELECT page, capture_time, host, year(moment)::INT AS capture_year, url_origin, status, digest, file_path,
       count(*) OVER same_second AS source_rows
FROM sound_captures
WINDOW same_second AS (PARTITION BY page, capture_time)
QUALIFY row_number() OVER (
    same_second ORDER BY indexed_at DESC, url_origin, status NULLS LAST, digest NULLS LAST, file_path NULLS LAST
) = 1
