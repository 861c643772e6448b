WITH delivered AS (
    SELECT file_name, cells['Archive_Link'] AS archive_link,
           regexp_extract(archive_link, '^https://web[.]archive[.]example/web/([0-9]+)/(.*)', ['t', 'url']) AS link
    FROM csv_rows
    WHERE kind = 'list'
), judged AS (
    SELECT *, CASE WHEN archive_link IS NULL THEN 'no_link' WHEN $host(link.url) IS NULL THEN 'bad_url'
                   WHEN $moment(link.t[:14]) IS NULL THEN 'bad_timestamp' ELSE 'usable' END AS finding
    FROM delivered
), counted AS (
    SELECT file_name, count(finding) AS row_count, count(*) FILTER (finding = 'no_link') AS no_link,
           count(*) FILTER (finding = 'bad_url') AS bad_url,
           count(*) FILTER (finding = 'bad_timestamp') AS bad_timestamp, count(*) FILTER (finding = 'usable') AS usable,
           count(DISTINCT archive_link) FILTER (finding = 'usable') AS requests
    FROM list_files LEFT JOIN judged USING (file_name)
    GROUP BY file_name
)
SELECT *, CASE WHEN file_name NOT IN (
                   SELECT file_name FROM csv_cells WHERE kind = 'list' AND line_no = 1 AND value = 'Archive_Link'
               ) THEN 'no_column'
               WHEN row_count = 0 THEN 'no_rows' WHEN usable = 0 THEN 'unusable'
               WHEN usable < row_count THEN 'partly_usable' ELSE 'usable' END AS verdict
FROM counted
