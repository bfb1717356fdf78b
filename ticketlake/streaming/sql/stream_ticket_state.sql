SELECT unique_key AS ticket_id, update_id, pulled_at, created_date, closed_date, agency, complaint_type AS problem,
       borough, status, (SELECT min(pulled_at) FROM request_updates u
             WHERE u.unique_key = l.unique_key) AS first_pulled_at
FROM ${latest_versions} l
