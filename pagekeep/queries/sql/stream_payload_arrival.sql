SELECT manifest_id, m.file_path, fetched_at, stored_at IS NOT NULL AS arrived, stored_at,
       octet_length(content) AS body_bytes
FROM manifests m
LEFT JOIN payloads p
  ON p.file_path = m.file_path AND stored_at BETWEEN fetched_at - INTERVAL 72 HOUR AND fetched_at + INTERVAL 1 HOUR
WHERE coalesce($stripped(response), '') NOT IN ('404', '500') AND m.file_path IS NOT NULL AND fetched_at IS NOT NULL
