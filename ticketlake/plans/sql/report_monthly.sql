SELECT date_trunc('month', created_date)::DATE AS report_month, borough, agency, problem,
       coalesce(public_view, 'Unknown') AS is_public_view, count(ticket_id) AS total_requests,
       count(*) FILTER (status = 'Closed') AS closed_requests,
       100 * closed_requests / nullif(total_requests, 0) AS closure_rate_pct,
       avg(date_sub('hour', created_date, closed_date)) AS avg_resolution_hours
FROM ${kept_tickets} LEFT JOIN ${public_views} USING (agency, problem, problem_detail)
GROUP BY report_month, borough, agency, problem, is_public_view
