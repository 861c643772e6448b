-- The index rows that have a host and a valid time.
SELECT * REPLACE ($stripped(capture_time) AS capture_time), $moment(capture_time) AS moment,
       $stripped(response) AS status, $host(url_origin) AS host, $path(url_origin) AS path, $page(url_origin) AS page
FROM captures
WHERE host IS NOT NULL AND moment IS NOT NULL
