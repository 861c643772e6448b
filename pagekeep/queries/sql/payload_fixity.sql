WITH expected AS (
    SELECT file_path, digest, max(byte_count) AS expected_bytes
    FROM captures
    WHERE file_path IS NOT NULL AND digest IS NOT NULL
    GROUP BY ALL
), actual AS (
    SELECT file_path, actual_bytes,
           range(32).list_transform(lambda n: ('0b' || substr(bits, 5 * n + 1, 5))::INT)
               .list_transform(lambda digit: 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[digit + 1])
               .array_to_string('') AS actual_digest
    FROM (
        SELECT file_path, octet_length(content) AS actual_bytes, unhex(sha1(content))::BIT::VARCHAR AS bits
        FROM payloads
    )
)
SELECT file_path, digest,
       CASE WHEN actual_bytes IS NULL THEN 'missing' WHEN actual_bytes < expected_bytes THEN 'truncated'
            ELSE 'altered' END AS problem,
       expected_bytes, actual_bytes, actual_digest
FROM expected LEFT JOIN actual USING (file_path)
WHERE actual_digest IS DISTINCT FROM digest
