SELECT DISTINCT url_origin, capture_time, url_archive, response, file_path FROM week_pairs
