SELECT unique_key AS ticket_id,
       unnest(first(struct_pack(resolution_action_updated_date, file_month, closed_date, created_date, status)
                    ORDER BY resolution_action_updated_date DESC NULLS LAST, file_month DESC,
                             closed_date DESC NULLS LAST, created_date DESC NULLS LAST, status NULLS LAST)),
       count(*) AS copies, count(DISTINCT file_month) AS file_count
FROM landed_requests WHERE unique_key IS NOT NULL GROUP BY unique_key
