SELECT target_uri, warc_date,
       CASE WHEN regexp_full_match(status, '[345][0-9][0-9]') THEN try_cast(status AS INT) ELSE 200 END AS status_code,
       CASE WHEN status_code BETWEEN 300 AND 399 THEN nullif($encoded(redirect_url), '') END AS redirect_to,
       CASE WHEN status_code = 200 THEN body_bytes ELSE 0 END AS body_bytes
FROM $converted(manifests)
WHERE status_code != 200 OR outcome != 'skipped'
