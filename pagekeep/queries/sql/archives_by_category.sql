WITH selected AS (
    SELECT DISTINCT category, url_origin, capture_time, url_archive, response, file_path
    FROM usable_links JOIN day_pairs USING (archive_link)
)
SELECT category, $counts(outcome)
FROM (SELECT DISTINCT category FROM usable_links) LEFT JOIN $converted(selected) USING (category)
GROUP BY category
