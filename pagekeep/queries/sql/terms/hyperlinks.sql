-- The links from stored pages with status 200 to other hosts.
SELECT DISTINCT year(moment)::INT AS capture_year, host, page, $host(url) AS target_host
FROM sound_captures
JOIN (
    SELECT file_path,
           unnest(regexp_extract_all(decode(content, 'replace'), '(?i)href=["'']?(https?://[^"''\s\v>]*)["''\s\v>]', 1))
               AS url
    FROM payloads
) USING (file_path)
WHERE status = '200' AND target_host != host
