SELECT (SELECT count(*) FROM manifest_files WHERE $is_csv(file_name)) AS files_combined, $counts(outcome)
FROM $converted(folder_rows)
