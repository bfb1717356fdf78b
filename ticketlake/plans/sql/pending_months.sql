SELECT file_month, if(file_month = DATE '2026-03-01', 'current_month', 'not_landed') AS reason,
       (SELECT count(*) FROM ${source_by_month} s WHERE s.file_month = m.file_month) AS source_rows
FROM ${covered_months} m
WHERE file_month = DATE '2026-03-01' OR file_month NOT IN (SELECT file_month FROM landed_requests)
