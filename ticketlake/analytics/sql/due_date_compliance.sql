SELECT date_trunc('month', due_date)::DATE AS due_month, agency, borough, count(*) AS due_rows,
       count(*) FILTER (kind = 'on_time') AS on_time_rows, count(*) FILTER (kind = 'late') AS late_rows,
       count(*) FILTER (kind = 'overdue') AS overdue_rows, 100 * on_time_rows / due_rows AS on_time_pct,
       avg(date_sub('hour', due_date, closed_date)) FILTER (kind = 'late') AS avg_hours_late
FROM (SELECT *, CASE WHEN closed_date <= due_date THEN 'on_time' WHEN closed_date < TIMESTAMP '2026-03-15' THEN 'late'
                     ELSE 'overdue' END AS kind
      FROM landed_requests WHERE due_date < TIMESTAMP '2026-03-15')
GROUP BY due_month, agency, borough
