WITH entries AS (
    SELECT DISTINCT collection_id, url, archive_link, $page(url) AS listed_page,
           CASE WHEN $host(url) != host THEN 'other_host' ELSE 'other_path' END AS drift
    FROM usable_links
    WHERE listed_page != page
)
SELECT collection_id, url, archive_link, drift, count(DISTINCT capture_time) AS listed_captures
FROM entries LEFT JOIN sound_captures ON page = listed_page AND status = '200'
GROUP BY ALL
