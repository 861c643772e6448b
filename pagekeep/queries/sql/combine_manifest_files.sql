SELECT * FROM folder_rows
