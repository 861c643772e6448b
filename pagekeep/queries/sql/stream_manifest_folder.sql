SELECT file_name, $counts(outcome) FROM $converted(folder_rows) GROUP BY file_name
