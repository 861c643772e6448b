SELECT to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start, $counts(outcome),
       sum(body_bytes)::BIGINT AS body_bytes
FROM $converted(manifests)
WHERE fetched_at IS NOT NULL
GROUP BY hour_start
