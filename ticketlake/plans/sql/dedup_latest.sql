SELECT created_date, problem, problem_detail, additional_details, agency, incident_address, x_coordinate_state_plane,
       y_coordinate_state_plane, closed_date, ticket_id, status, borough, report_count
FROM ${kept_tickets}
