WITH together AS (SELECT * FROM new_rows UNION ALL BY NAME SELECT * FROM manifests)
SELECT target_uri, warc_date, status_line, body_sha256 FROM $converted(together) WHERE outcome != 'skipped'
