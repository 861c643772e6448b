SELECT capture_year, host AS source_host, target_host, count(*) AS pages,
       (capture_year || target_host) IN (SELECT year(moment) || host FROM sound_captures) AS target_captured
FROM hyperlinks
GROUP BY capture_year, host, target_host
