WITH attempts AS (
    SELECT url_origin, capture_time, status, file_path, fetched_at AS noted_at, false AS is_new FROM sound_manifests
    UNION ALL
    SELECT url_origin, $stripped(capture_time), $stripped(response), file_path, modified_at, true
    FROM folder_rows JOIN manifest_files USING (file_name)
    WHERE $host(url_origin) IS NOT NULL AND $moment(capture_time) IS NOT NULL
)
SELECT * EXCLUDE (is_new),
       CASE WHEN bool_and(is_new) OVER capture THEN 'inserted' WHEN is_new THEN 'updated' ELSE 'kept' END AS action
FROM attempts
WINDOW capture AS (PARTITION BY url_origin, capture_time)
QUALIFY row_number() OVER (
    capture ORDER BY noted_at DESC NULLS LAST, is_new DESC, status DESC NULLS LAST, file_path DESC NULLS LAST
) = 1
