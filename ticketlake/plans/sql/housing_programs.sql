-- One program per key of the housing lookup.
SELECT 'Department of Housing Preservation and Development' AS agency, complaint_type AS problem,
       descriptor AS problem_detail, min(bmp) AS building_management_program
FROM housing_complaint_details GROUP BY ALL
