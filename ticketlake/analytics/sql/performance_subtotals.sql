SELECT grouping(report_year) = 1 AS all_years, grouping(borough) = 1 AS all_boroughs,
       grouping(agency) = 1 AS all_agencies,
       report_year, borough, agency, count(ticket_id) AS total_requests,
       count(*) FILTER (status = 'Closed') AS closed_requests,
       100 * closed_requests / nullif(total_requests, 0) AS closure_rate_pct,
       avg(date_sub('hour', created_date, closed_date)) AS avg_resolution_hours
FROM (SELECT *, year(created_date) AS report_year FROM ${kept_tickets})
GROUP BY CUBE (report_year, borough, agency) HAVING count(*) > 0
