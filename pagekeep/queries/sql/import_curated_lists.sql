WITH delivered AS (
    SELECT file_name, cells['URL'] AS url, cells['Category'] AS category, cells['Archive_Link'] AS archive_link,
           regexp_extract(archive_link, '^https://web[.]archive[.]example/web/([0-9]{14})[0-9]*/(.*)', ['t', 'url'])
               AS link
    FROM csv_rows
    WHERE kind = 'list'
)
SELECT file_name, url, category, archive_link,
       CASE WHEN $moment(link.t) IS NULL OR $host(link.url) IS NULL THEN 'rejected'
            WHEN archive_link IN (SELECT archive_link FROM curated_urls) THEN 'known'
            ELSE 'new' END AS action
FROM delivered
