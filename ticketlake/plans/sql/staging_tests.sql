WITH t AS ${tickets}
SELECT 'unique_ticket_id' AS test_name, ticket_id, count(*) AS failing_rows
FROM t WHERE ticket_id IS NOT NULL GROUP BY ticket_id HAVING count(*) > 1
UNION ALL SELECT 'not_null_ticket_id', ticket_id, count(*) FROM t WHERE ticket_id IS NULL GROUP BY ticket_id
UNION ALL SELECT 'not_null_created_date', ticket_id, count(*) FROM t WHERE created_date IS NULL GROUP BY ticket_id
