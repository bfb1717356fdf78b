-- Each ticket once per combination of lookup entries that match it.
SELECT t.*, coalesce(a.public_view, 'Unknown') AS is_public_view, h.bmp AS building_management_program
FROM ${tickets} t
LEFT JOIN (SELECT DISTINCT * FROM agency_complaint_details) a
    ON a.agency = t.agency AND a.complaint_type = t.problem AND a.descriptor = t.problem_detail
LEFT JOIN (SELECT DISTINCT *, 'Department of Housing Preservation and Development' AS agency
      FROM housing_complaint_details) h
    ON h.agency = t.agency AND h.complaint_type = t.problem AND h.descriptor = t.problem_detail
