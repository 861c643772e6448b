-- Every data row as a map from header to cell. Of equal headers the first counts.
SELECT kind, file_name, map(list(header), list(nullif(value, ''))) AS cells
FROM csv_cells
JOIN (
    SELECT kind, file_name, value AS header, min(position) AS position FROM csv_cells WHERE line_no = 1 GROUP BY ALL
) USING (kind, file_name, position)
WHERE line_no > 1
GROUP BY kind, file_name, line_no
