SELECT target_uri, warc_date, status_line, body_sha256 FROM $converted(manifests) WHERE outcome != 'skipped'
