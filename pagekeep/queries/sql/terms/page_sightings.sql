SELECT host, page, capture_time, min(digest) AS digest
FROM sound_captures
WHERE status = '200' AND digest IS NOT NULL
GROUP BY ALL
