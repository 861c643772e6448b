SELECT * FROM week_pairs WHERE abs(offset_seconds) <= 86400
