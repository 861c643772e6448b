SELECT cells['Archive_Link'] AS archive_link FROM csv_rows WHERE kind = 'list'
