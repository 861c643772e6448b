SELECT manifest_id, url_origin, capture_time,
       CASE WHEN coalesce($stripped(capture_time), '') = '' THEN 'missing'
            WHEN regexp_full_match($stripped(capture_time), '[0-9]{14}') THEN 'no_such_time'
            ELSE 'bad_form' END AS reason
FROM manifests
WHERE $moment(capture_time) IS NULL
