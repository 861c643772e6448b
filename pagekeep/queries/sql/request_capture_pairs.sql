SELECT archive_link, url_origin, capture_time, response, offset_seconds FROM day_pairs
