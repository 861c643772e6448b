SELECT manifest_id, url_origin, capture_time, response, file_path FROM $converted(manifests) WHERE outcome = 'skipped'
