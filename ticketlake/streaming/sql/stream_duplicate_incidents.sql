SELECT problem, problem_detail, additional_details, created_date, agency, incident_address, x_coordinate_state_plane,
       y_coordinate_state_plane, count(DISTINCT ticket_id) AS ticket_count,
       first(ticket_id ORDER BY u.closed_date DESC NULLS LAST, ticket_id) AS kept_ticket_id,
       max(u.closed_date) AS closed_date, min(pulled_at) AS first_pulled_at
FROM ${distinct_updates} u WHERE ticket_id IS NOT NULL GROUP BY ALL HAVING ticket_count >= 2
