WITH asked AS (
    SELECT DISTINCT category, archive_link, unnest(['DAY', 'WEEK']) AS period_name FROM usable_links
), selected AS (
    SELECT category, period_name, host, url_origin, capture_time, greatest(max(byte_count), 0) AS bytes
    FROM asked JOIN week_pairs USING (archive_link)
    WHERE period_name = 'WEEK' OR abs(offset_seconds) <= 86400
    GROUP BY ALL
)
SELECT category, period_name, requests, count(host) AS captures, count(DISTINCT host) AS hosts,
       coalesce(sum(bytes), 0)::BIGINT AS total_bytes
FROM (SELECT category, period_name, count(*) AS requests FROM asked GROUP BY ALL)
LEFT JOIN selected USING (category, period_name)
GROUP BY ALL
