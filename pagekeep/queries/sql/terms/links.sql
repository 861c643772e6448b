-- Every curated row with the pieces of its link.
SELECT *, $moment(link_time) AS moment, $host(link_url) AS host, $path(link_url) AS path, $page(link_url) AS page
FROM (
    SELECT *, regexp_extract(archive_link, '^https://web[.]archive[.]example/web/([0-9]+)/(.*)', 1)[:14] AS link_time,
           regexp_extract(archive_link, '^https://web[.]archive[.]example/web/([0-9]+)/(.*)', 2) AS link_url
    FROM curated_urls
)
