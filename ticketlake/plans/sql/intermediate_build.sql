SELECT problem, created_date, agency, incident_address,
       x_coordinate_state_plane::DECIMAL(38, 9) AS x_coordinate_state_plane,
       y_coordinate_state_plane::DECIMAL(38, 9) AS y_coordinate_state_plane, problem_detail, additional_details,
       unnest(first(struct_pack(ticket_id, closed_date, status, borough, is_public_view, building_management_program)
                    ORDER BY closed_date DESC NULLS LAST, ticket_id NULLS LAST, status NULLS LAST, borough NULLS LAST,
                             is_public_view, building_management_program NULLS LAST)),
       count(ticket_id) AS multiple_tickets_count
FROM ${tickets_with_entries}
GROUP BY 1, 2, 3, 4, 5, 6, 7, 8
