WITH cleaned AS (SELECT * REPLACE ($default_port_removed(url_origin) AS url_origin) FROM manifests)
SELECT target_uri, warc_date, status_line, body_bytes FROM $converted(cleaned) WHERE outcome != 'skipped'
