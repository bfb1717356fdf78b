SELECT ticket_id, created_date, closed_date, problem, problem_detail, incident_address, status,
       date_sub('hour', created_date, closed_date) AS resolution_hours
FROM ${tickets}
WHERE year(created_date) = 2025 AND problem IN ('COLD FLAT', 'Loud Neighbors') AND borough = 'CORVANE'
