SELECT m.file_month, if(m.file_month IN (SELECT file_month FROM landed_requests), 'skipped', 'loaded') AS load_action,
       count(l.file_month) AS row_count, count(created_date) AS dated_rows, count(closed_date) AS closed_rows,
       max(created_date) AS last_created
FROM ${covered_months} m LEFT JOIN ${backfilled_lake} l ON l.file_month = m.file_month
WHERE year(m.file_month) = 2024
GROUP BY m.file_month
