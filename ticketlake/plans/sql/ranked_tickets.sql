-- Every ticket with its rank among the reports of its incident, and facts about that incident.
SELECT *, row_number() OVER ranked AS rank_no, count(*) OVER incident AS group_rows,
       count(ticket_id) OVER incident AS report_count,
       first_value(ticket_id) OVER ranked AS kept_ticket_id, first_value(closed_date) OVER ranked AS kept_closed_date
FROM ${tickets}
WINDOW incident AS (PARTITION BY created_date, problem, problem_detail, additional_details, agency, incident_address,
                                 x_coordinate_state_plane, y_coordinate_state_plane),
       ranked AS (incident ORDER BY closed_date DESC NULLS LAST, ticket_id NULLS LAST, status NULLS LAST,
                                    borough NULLS LAST)
