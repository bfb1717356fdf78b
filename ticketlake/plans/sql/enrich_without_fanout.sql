SELECT ticket_id, created_date, agency, problem, problem_detail, coalesce(public_view, 'Unknown') AS is_public_view,
       building_management_program, report_count AS multiple_tickets_count
FROM ${ranked_tickets}
LEFT JOIN ${public_views} USING (agency, problem, problem_detail)
LEFT JOIN ${housing_programs} USING (agency, problem, problem_detail)
