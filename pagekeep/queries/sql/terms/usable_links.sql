SELECT * REPLACE (coalesce(nullif(lower($stripped(category)), ''), 'unknown') AS category)
FROM links
WHERE host IS NOT NULL AND moment IS NOT NULL
