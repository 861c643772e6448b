SELECT file_name, cells['timestamp'] AS capture_time, cells['url_archive'] AS url_archive,
       cells['url_origin'] AS url_origin, cells['redirect_url'] AS redirect_url, cells['response'] AS response,
       cells['file'] AS file_path, cells['note'] AS note
FROM csv_rows
WHERE kind = 'manifest'
