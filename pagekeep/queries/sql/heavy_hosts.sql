SELECT host, count(*) AS est_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM sound_captures
GROUP BY host
QUALIFY 1000 * est_rows >= total_rows
