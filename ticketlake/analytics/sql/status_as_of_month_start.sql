WITH states AS (
    SELECT *
    FROM request_updates JOIN ${covered_months} ON pulled_at < file_month
    WHERE unique_key IS NOT NULL AND file_month >= DATE '2025-08-01'
    QUALIFY row_number() OVER (PARTITION BY file_month, unique_key ORDER BY pulled_at DESC, update_id DESC) = 1
)
SELECT file_month AS as_of_date, agency, status, count(*) AS ticket_count,
       count(*) FILTER (closed_date IS NULL AND due_date < file_month) AS past_due_tickets
FROM states GROUP BY ALL
