WITH checked AS (
    SELECT collection_id, lower(run_mode) AS run, lower(coalesce(period_name, 'day')) AS period,
           CASE WHEN run IS NULL OR run NOT IN ('download', 'convert', 'full') THEN 'bad_mode'
                WHEN period NOT IN ('day', 'week') THEN 'bad_period'
                WHEN run != 'download' AND (output_name IS NULL OR output_name = '') THEN 'no_output'
                ELSE 'done' END AS state,
           run = 'convert' OR reset_flag IS NOT TRUE AS resumes
    FROM collections
), earlier AS (
    SELECT collection_id, url_origin, $stripped(capture_time) AS capture_time, url_archive, response, file_path
    FROM manifests JOIN checked USING (collection_id)
    WHERE resumes
), fetched AS (
    SELECT DISTINCT collection_id, url_origin, capture_time, url_archive, response, file_path
    FROM checked JOIN usable_links USING (collection_id) JOIN week_pairs USING (archive_link)
    ANTI JOIN earlier USING (collection_id, url_origin, capture_time)
    WHERE run != 'convert' AND (period = 'week' OR abs(offset_seconds) <= 86400)
), together AS (
    SELECT * FROM earlier UNION ALL SELECT * FROM fetched
), written AS (
    SELECT collection_id FROM $converted(together) WHERE outcome != 'skipped'
)
SELECT collection_id, state,
       CASE WHEN state = 'done' AND run != 'convert'
            THEN (SELECT count(*) FROM fetched f WHERE f.collection_id = c.collection_id) END AS downloaded,
       CASE WHEN state = 'done' AND run != 'download'
            THEN (SELECT count(*) FROM written w WHERE w.collection_id = c.collection_id) END AS records
FROM checked c
