-- Every request with every sound index row under its URL within a week.
SELECT r.archive_link, r.page AS request_page, c.*, date_diff('second', r.moment, c.moment) AS offset_seconds
FROM requests r JOIN sound_captures c ON c.host = r.host AND starts_with(c.path, r.path)
WHERE abs(offset_seconds) <= 7 * 86400
