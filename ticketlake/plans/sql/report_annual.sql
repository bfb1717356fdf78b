SELECT year(created_date) AS report_year, borough, agency, problem, count(ticket_id) AS total_requests,
       count(*) FILTER (status = 'Closed') AS closed_requests,
       avg(date_sub('hour', created_date, closed_date)) AS avg_resolution_hours
FROM ${kept_tickets} GROUP BY ALL
