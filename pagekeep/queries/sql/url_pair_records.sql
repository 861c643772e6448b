SELECT manifest_id, capture_time, unnest(['url_origin', 'url_archive']) AS url_kind,
       unnest([url_origin, url_archive]) AS url, 'text/html' AS content_type
FROM manifests
