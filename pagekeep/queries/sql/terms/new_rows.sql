SELECT * FROM day_harvest ANTI JOIN sound_manifests USING (url_origin, capture_time)
