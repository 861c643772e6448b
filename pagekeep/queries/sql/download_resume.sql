SELECT * FROM new_rows
