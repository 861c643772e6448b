WITH outcomes AS (
    SELECT coalesce($host(url_origin), '') AS host, outcome, body_bytes,
           row_number() OVER (PARTITION BY host, file_path, outcome) AS use_no
    FROM $converted(manifests)
)
SELECT host, $counts(outcome), sum(o.body_bytes)::BIGINT AS body_bytes,
       sum(if(use_no = 1, o.body_bytes, 0))::BIGINT AS distinct_bytes
FROM outcomes o
GROUP BY host
