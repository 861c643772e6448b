SELECT manifest_id, capture_time,
       replace(url_origin, ':80', '') AS origin_literal, replace(url_archive, ':80', '') AS archive_literal,
       $default_port_removed(url_origin) AS origin_clean, $default_port_removed(url_archive) AS archive_clean,
       coalesce(origin_literal != origin_clean OR archive_literal != archive_clean, false) AS ways_differ
FROM manifests
