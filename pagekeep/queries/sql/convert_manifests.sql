SELECT target_uri, warc_date, status_line, content_type, body_bytes, body_sha256
FROM $converted(manifests)
WHERE outcome != 'skipped'
