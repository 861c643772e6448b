SELECT file_path, stored_at, octet_length(content) AS body_bytes
FROM payloads
ANTI JOIN captures USING (file_path) ANTI JOIN manifests USING (file_path) ANTI JOIN folder_rows USING (file_path)
