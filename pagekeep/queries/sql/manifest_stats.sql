SELECT (SELECT count(*) FROM manifest_files WHERE $is_csv(file_name)) AS files_combined, count(*) AS total
FROM folder_rows
