SELECT ticket_id, created_date, agency, problem, problem_detail, is_public_view, building_management_program
FROM ${tickets_with_entries}
