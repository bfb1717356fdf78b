SELECT report_year, agency, problem, len(h) AS closed_rows, h[(50 * len(h) + 99) // 100] AS p50_hours,
       h[(90 * len(h) + 99) // 100] AS p90_hours, h[(99 * len(h) + 99) // 100] AS p99_hours, h[-1] AS max_hours
FROM (SELECT year(created_date) AS report_year, agency, problem, list_sort(list(resolution_hours)) AS h
      FROM ${resolved_tickets} GROUP BY ALL)
