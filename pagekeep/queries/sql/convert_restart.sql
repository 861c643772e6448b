SELECT manifest_id, $counts(outcome), total - skipped AS records, sum(body_bytes)::BIGINT AS body_bytes
FROM $converted(manifests)
GROUP BY manifest_id
