SELECT url_origin, capture_time, timezone('UTC', t) AS capture_ts, strftime(t, '%Y') AS year_text,
       strftime(t, '%m') AS month_text, strftime(t, '%d') AS day_text, strftime(t, '%H') AS hour_text,
       strftime(t, '%M') AS minute_text, strftime(t, '%S') AS second_text, strftime(t, '%Y-%m-%d %H:%M:%S') AS pretty,
       $digits(t) AS compact, strftime(t, '%Y-%m-%dT%H:%M:%SZ') AS warc_date
FROM (SELECT *, $moment(capture_time) AS t FROM captures)
