SELECT unique_key AS ticket_id, agency, complaint_type AS problem, status, due_date,
       date_sub('hour', due_date, clock) AS overdue_hours
FROM (SELECT *, (SELECT max(pulled_at) FROM request_updates) AS clock FROM ${latest_versions})
WHERE due_date < clock AND closed_date IS NULL AND status IS DISTINCT FROM 'Closed'
