SELECT target_uri, if($moment(capture_time) IS NULL, NULL, warc_date) AS warc_date, status_line, content_type,
       body_bytes
FROM $converted(manifests)
WHERE status IN ('404', '500')
