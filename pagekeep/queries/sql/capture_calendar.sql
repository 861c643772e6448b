SELECT coalesce(month_span, year_span, 'all') AS span, count(DISTINCT capture) AS captures,
       count(DISTINCT capture) FILTER (status = '200') AS ok_captures,
       count(DISTINCT capture) FILTER (status = '404') AS missing_captures,
       count(DISTINCT page) AS pages, count(DISTINCT host) AS hosts
FROM (
    SELECT *, strftime(moment, '%Y') AS year_span, strftime(moment, '%Y-%m') AS month_span,
           capture_time || url_origin AS capture
    FROM sound_captures
)
GROUP BY ROLLUP (year_span, month_span)
