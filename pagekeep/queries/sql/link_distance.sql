WITH RECURSIVE reached (host, distance, via_host) USING KEY (host) AS (
    SELECT DISTINCT host, 0::BIGINT, NULL::VARCHAR FROM requests
    UNION ALL
    SELECT target_host, min(distance) + 1, min(host)
    FROM reached JOIN hyperlinks USING (host)
    WHERE target_host NOT IN (SELECT host FROM recurring.reached)
    GROUP BY target_host
)
SELECT * FROM reached
