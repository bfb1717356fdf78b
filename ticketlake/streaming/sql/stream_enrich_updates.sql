SELECT update_id, pulled_at, ticket_id, agency, problem, problem_detail, status,
       coalesce(public_view, 'Unknown') AS is_public_view, building_management_program
FROM ${distinct_updates}
LEFT JOIN ${public_views} USING (agency, problem, problem_detail)
LEFT JOIN ${housing_programs} USING (agency, problem, problem_detail)
