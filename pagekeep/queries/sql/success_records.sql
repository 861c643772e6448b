SELECT target_uri, if($moment(capture_time) IS NULL, NULL, warc_date) AS warc_date, status_line, content_type,
       response, body_bytes, body_sha256
FROM $converted(manifests)
WHERE outcome = 'successful'
