SELECT $declared_type(file_path) AS declared_type,
       CASE WHEN hex(content) LIKE 'FFD8FF%' THEN 'image/jpeg' WHEN hex(content) LIKE '89504E47%' THEN 'image/png'
            WHEN hex(content) LIKE '47494638%' THEN 'image/gif'
            WHEN hex(content) LIKE '25504446%' THEN 'application/pdf'
            WHEN regexp_matches(hex(content), '^(20|0[9ABCD])*3C') THEN 'text/html'
            WHEN octet_length(content) = 0 THEN 'empty' ELSE 'other' END AS seen_type,
       count(*) AS files, sum(octet_length(content))::BIGINT AS total_bytes, min(file_path) AS first_path
FROM payloads
GROUP BY ALL
