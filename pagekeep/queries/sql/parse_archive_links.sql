WITH checked AS (
    SELECT *, CASE WHEN host IS NULL THEN 'bad_url' WHEN moment IS NULL THEN 'bad_timestamp' END AS reject_reason,
           CASE WHEN reject_reason IS NULL THEN moment END AS t
    FROM links
)
SELECT collection_id, archive_link, reject_reason, $digits(t) AS request_time,
       CASE WHEN reject_reason IS NULL THEN link_url END AS archived_url,
       $digits(t - INTERVAL 1 DAY) AS day_start, $digits(t + INTERVAL 1 DAY) AS day_end,
       $digits(t - INTERVAL 7 DAY) AS week_start, $digits(t + INTERVAL 7 DAY) AS week_end
FROM checked
