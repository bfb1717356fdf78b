-- The raw source rows with their covered month, null if they have none.
SELECT s.*, m.file_month
FROM source_requests s LEFT JOIN ${covered_months} m ON left(s.created_date, 8) = strftime(m.file_month, '%Y-%m-')
