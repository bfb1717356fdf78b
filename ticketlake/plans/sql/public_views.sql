-- One public view per key of the agency lookup.
SELECT agency, complaint_type AS problem, descriptor AS problem_detail,
       min(coalesce(public_view, 'Unknown')) AS public_view
FROM agency_complaint_details GROUP BY ALL
