SELECT manifest_id, url_origin, file_path, if(outcome IN ('successful', 'skipped'), 'payload', outcome) AS route,
       warc_date, if(outcome = 'skipped', NULL, content_type) AS content_type, outcome,
       if(outcome = 'skipped', NULL, body_bytes) AS body_bytes
FROM $converted(manifests)
