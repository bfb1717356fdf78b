SELECT agency, borough, count(*) AS closed_rows, avg(resolution_hours) AS avg_hours, avg(expected) AS expected_hours,
       avg_hours / nullif(expected_hours, 0) AS gap_ratio
FROM (SELECT *, avg(resolution_hours) OVER (PARTITION BY agency, problem, year(created_date)) AS expected
      FROM ${resolved_tickets})
GROUP BY agency, borough
