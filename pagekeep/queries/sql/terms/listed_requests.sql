-- The distinct usable links of each list file.
SELECT DISTINCT file_name, archive_link, $moment(link.t) AS moment, $host(link.url) AS host, $path(link.url) AS path
FROM (
    SELECT file_name, cells['Archive_Link'] AS archive_link, regexp_extract(
        archive_link, '^https://web[.]archive[.]example/web/([0-9]{14})[0-9]*/(.*)', ['t', 'url']
    ) AS link
    FROM csv_rows
    WHERE kind = 'list'
)
WHERE host IS NOT NULL AND moment IS NOT NULL
