SELECT date_trunc('month', created_date)::DATE AS report_month, borough, agency, complaint_type AS problem,
       count(*) AS total_requests, count(*) FILTER (status = 'Closed') AS closed_requests,
       100 * closed_requests / total_requests AS closure_rate_pct,
       avg(date_sub('hour', created_date, closed_date)) AS avg_resolution_hours
FROM ${latest_versions} GROUP BY report_month, borough, agency, problem
