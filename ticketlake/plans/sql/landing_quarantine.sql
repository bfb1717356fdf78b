SELECT max(cell) FILTER (column_name = 'unique_key') AS unique_key,
       max(cell) FILTER (column_name = 'created_date') AS created_date,
       max(cell) FILTER (column_name = 'agency') AS agency,
       list(column_name ORDER BY column_name)
           FILTER (verdict = 'bad' OR verdict <> 'good' AND column_name IN ('unique_key', 'created_date')) AS faults
FROM ${cell_verdicts} GROUP BY row_no HAVING faults IS NOT NULL
