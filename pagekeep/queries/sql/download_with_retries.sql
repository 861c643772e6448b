WITH failing AS (
    SELECT address, CASE WHEN NOT bool_or(try_no = 1) THEN 0 WHEN NOT bool_or(try_no = 2) THEN 1
                         WHEN NOT bool_or(try_no = 3) THEN 2 ELSE 3 END AS failed
    FROM remote_faults
    GROUP BY address
), refused AS (
    SELECT address, failed, max(http_status) AS last_refusal
    FROM failing JOIN remote_faults USING (address)
    WHERE try_no = failed AND failed > 0
    GROUP BY address, failed
), named_files AS (
    SELECT DISTINCT 'https://web.archive.example/web/' || capture_time || 'id_/' || url_origin AS address, file_path
    FROM day_pairs
    WHERE archive_link NOT IN (SELECT address FROM refused WHERE failed = 3)
), asked AS (
    SELECT 'listing' AS kind, archive_link AS address, NULL AS size FROM requests
    UNION ALL
    SELECT 'capture', address, coalesce(sum(octet_length(content)), 0)
    FROM named_files LEFT JOIN payloads USING (file_path)
    GROUP BY address
)
SELECT kind, address, least(coalesce(failed, 0) + 1, 3)::BIGINT AS tries,
       CASE WHEN failed = 3 THEN 'given_up' ELSE 'answered' END AS outcome, last_refusal,
       CASE WHEN outcome = 'answered' THEN size::BIGINT END AS bytes_saved
FROM asked LEFT JOIN refused USING (address)
