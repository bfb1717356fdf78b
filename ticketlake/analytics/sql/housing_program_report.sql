SELECT year(created_date) AS report_year, borough, bmp AS building_management_program, count(*) AS request_count,
       count(*) FILTER (status = 'Closed') AS closed_requests, count(DISTINCT bbl) AS buildings,
       avg(date_sub('hour', created_date, closed_date)) AS avg_resolution_hours
FROM landed_requests
LEFT JOIN (SELECT DISTINCT * FROM housing_complaint_details WHERE bmp IS NOT NULL) USING (complaint_type, descriptor)
WHERE 'Department of Housing Preservation and Development' IN (agency, agency_name)
GROUP BY ALL
