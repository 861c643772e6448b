-- Every cell of the manifest and list files, by line and position. Line 1 is the header.
WITH files AS (
    SELECT 'manifest' AS kind, file_name, content, ',' AS sep FROM manifest_files WHERE $is_csv(file_name)
    UNION ALL
    SELECT 'list', file_name, content, ';' FROM list_files
), split AS (
    SELECT kind, file_name, sep, '(?:"(?:[^"]|"")*"?)?[^' || sep || '\n]*' AS cell,
           list_filter(
               regexp_extract_all(regexp_replace(content, '^\x{FEFF}', ''), cell || '(?:' || sep || cell || ')*\n?'),
               lambda line: line NOT IN ('', chr(10), chr(13) || chr(10))
           ) AS lines
    FROM files
), lines AS (
    SELECT kind, file_name, sep, generate_subscripts(lines, 1) AS line_no,
           regexp_extract_all(sep || unnest(lines), sep || '(' || cell || '\n?)', 1) AS cells
    FROM split
), cells AS (
    SELECT kind, file_name, line_no, generate_subscripts(cells, 1) AS position,
           regexp_extract(unnest(cells), '(?s)^(?:"((?:[^"]|"")*)"?)?(.*?)(?:\r?\n)?$', ['quoted', 'plain']) AS cell
    FROM lines
)
SELECT kind, file_name, line_no, position, replace(cell.quoted, '""', '"') || cell.plain AS value FROM cells
