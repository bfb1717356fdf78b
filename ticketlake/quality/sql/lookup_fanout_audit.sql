WITH entries AS (
    SELECT 'agency' AS lookup, agency, complaint_type, descriptor, public_view AS value
    FROM (SELECT DISTINCT * FROM agency_complaint_details)
    UNION ALL
    SELECT DISTINCT 'housing', 'Department of Housing Preservation and Development', complaint_type, descriptor, bmp
    FROM housing_complaint_details
),
repeated AS (
    SELECT lookup, agency, complaint_type AS problem, descriptor AS problem_detail, count(*) AS entries,
           count(DISTINCT [value]) AS distinct_values
    FROM entries WHERE agency IS NOT NULL AND complaint_type IS NOT NULL AND descriptor IS NOT NULL
    GROUP BY ALL HAVING count(*) > 1
)
SELECT repeated.*, coalesce(n, 0) AS ticket_rows, ticket_rows * (entries - 1) AS extra_rows
FROM repeated
LEFT JOIN (SELECT agency, problem, problem_detail, count(*) AS n FROM ${tickets} GROUP BY ALL)
    USING (agency, problem, problem_detail)
