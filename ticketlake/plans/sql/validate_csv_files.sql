WITH records AS ${csv_records},
files AS (
    SELECT file_name, count(*) AS line_count, sum(length(line) - length(replace(line, '"', ''))) % 2 = 1 AS cut_off
    FROM extract_lines GROUP BY file_name
),
whole AS (
    SELECT f.file_name, coalesce(h.cells, []) AS header, (SELECT list(name) FROM ${ticket_column_names}) AS expected,
           count(r.record_no) AS record_count, count(*) FILTER (len(r.cells) <> len(h.cells)) AS ragged_records
    FROM files f
    LEFT JOIN records h ON h.file_name = f.file_name AND h.record_no = 0
    LEFT JOIN records r ON r.file_name = f.file_name AND r.record_no > 0
    WHERE NOT cut_off GROUP BY f.file_name, h.cells
)
SELECT file_name, line_count, cut_off, record_count, ragged_records,
       list_sort([name FOR name IN expected IF NOT list_contains(header, name)]) AS missing_columns,
       list_sort(list_distinct([name FOR name IN header IF NOT list_contains(expected, name)])) AS unknown_columns
FROM files LEFT JOIN whole USING (file_name)
