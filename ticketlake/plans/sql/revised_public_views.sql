-- One public view per key of the agency lookup's next edition.
SELECT agency, problem, problem_detail, min(coalesce(public_view, 'Unknown')) AS public_view
FROM ${lookup_records} WHERE file_name = 'agency_details.csv' GROUP BY ALL
