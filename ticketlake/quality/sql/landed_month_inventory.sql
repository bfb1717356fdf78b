WITH shared AS (SELECT unique_key FROM landed_requests GROUP BY 1 HAVING count(DISTINCT file_month) > 1),
filled AS (
    FROM (SELECT file_month, count(COLUMNS(* EXCLUDE (file_month))) FROM landed_requests GROUP BY 1)
    UNPIVOT (cells FOR name IN (COLUMNS(* EXCLUDE (file_month))))
)
SELECT file_month, count(*) AS row_count, count(DISTINCT l.unique_key) AS ticket_count,
       count(DISTINCT shared.unique_key) AS shared_tickets, min(created_date) AS first_created,
       max(created_date) AS last_created, count(*) FILTER (created_date IS NULL) AS undated_rows,
       (SELECT coalesce(list(name ORDER BY name), []) FROM filled WHERE filled.file_month = l.file_month AND cells = 0)
           AS empty_columns
FROM landed_requests l LEFT JOIN shared ON shared.unique_key = l.unique_key
GROUP BY file_month
