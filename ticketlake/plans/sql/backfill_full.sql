SELECT file_month, loaded, unique_key, created_date, closed_date, agency, complaint_type, descriptor, status, borough,
       incident_zip, council_district
FROM ${backfilled_lake}
