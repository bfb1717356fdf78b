-- The records of the lookup files, with their cells found by header.
WITH lines AS (
    SELECT file_name, line, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
           [nullif(CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"') ELSE cell END, '')
            FOR cell IN regexp_extract_all(line || '|', '("(?:[^"]|"")*"|[^|]*)[|]', 1)] AS cells
    FROM lookup_lines
)
SELECT r.file_name,
       r.cells[list_position(h.cells, 'Agency')] AS agency,
       r.cells[list_position(h.cells, 'Complaint Type')] AS problem,
       r.cells[list_position(h.cells, 'Descriptor')] AS problem_detail,
       r.cells[list_position(h.cells, 'Public View')] AS public_view,
       r.cells[list_position(h.cells, 'Location_Type')] AS location_type,
       r.cells[list_position(h.cells, 'BMP')] AS building_management_program
FROM lines r JOIN lines h ON h.file_name = r.file_name AND h.is_header
WHERE NOT r.is_header AND r.line <> ''
