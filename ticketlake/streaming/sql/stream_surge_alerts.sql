SELECT window_start, window_start + INTERVAL 6 HOUR AS window_end, borough, problem,
       count(DISTINCT ticket_id) AS ticket_count, min(created_date) AS first_created, max(created_date) AS last_created
FROM (SELECT *, date_trunc('hour', created_date) - to_hours(unnest(range(6))) AS window_start FROM ${distinct_updates})
WHERE ticket_id IS NOT NULL AND created_date IS NOT NULL AND borough IS NOT NULL AND problem IS NOT NULL
GROUP BY window_start, borough, problem HAVING ticket_count >= 3
