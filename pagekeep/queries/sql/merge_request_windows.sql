WITH windows AS (
    SELECT page, greatest(moment - INTERVAL 7 DAY, TIMESTAMP '0001-01-01 00:00:00') AS opens,
           least(moment + INTERVAL 7 DAY, TIMESTAMP '9999-12-31 23:59:59') AS closes,
           coalesce(opens > lag(closes) OVER (PARTITION BY page ORDER BY moment), true) AS is_first
    FROM requests
), merged AS (
    SELECT page, min(opens) AS opens, max(closes) AS closes, count(*) AS requests
    FROM (SELECT *, count_if(is_first) OVER (PARTITION BY page ORDER BY opens) AS stretch FROM windows)
    GROUP BY page, stretch
)
SELECT page, $digits(opens) AS window_start, $digits(closes) AS window_end, requests FROM merged
