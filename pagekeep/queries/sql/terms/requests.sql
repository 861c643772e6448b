SELECT DISTINCT archive_link, moment, host, path, page FROM usable_links
