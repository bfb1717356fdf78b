SELECT year(created_date) AS report_year, agency, problem, problem_detail,
       coalesce(loaded.public_view, 'Unknown') AS old_view, coalesce(revised.public_view, 'Unknown') AS new_view,
       count(*) AS row_count
FROM ${tickets}
LEFT JOIN ${public_views} loaded USING (agency, problem, problem_detail)
LEFT JOIN ${revised_public_views} revised USING (agency, problem, problem_detail)
WHERE old_view <> new_view GROUP BY ALL
