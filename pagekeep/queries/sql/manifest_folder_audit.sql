WITH lines AS (
    SELECT file_name, line_no, list(value) AS cells,
           first_value(cells) OVER (PARTITION BY file_name ORDER BY line_no) AS header
    FROM csv_cells
    WHERE kind = 'manifest'
    GROUP BY file_name, line_no
), shapes AS (
    SELECT file_name, count(*) FILTER (line_no > 1) AS row_count,
           count(*) FILTER (len(cells) != len(header)) AS ragged_rows, coalesce(any_value(header), []) AS names
    FROM manifest_files LEFT JOIN lines USING (file_name)
    WHERE $is_csv(file_name)
    GROUP BY file_name
)
SELECT file_name, row_count IS NOT NULL AS taken, row_count, ragged_rows,
       if(taken, concat_ws(',', list_filter(['file', 'response', 'timestamp', 'url_origin'],
                                            lambda name: NOT list_contains(names, name)).array_to_string(',')), NULL)
           AS missing_columns
FROM manifest_files LEFT JOIN shapes USING (file_name)
