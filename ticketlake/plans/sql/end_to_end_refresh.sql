WITH kept AS (
    SELECT *
    FROM ${backfilled_lake}
    QUALIFY row_number() OVER (
        PARTITION BY created_date, complaint_type, descriptor, descriptor_2, agency, incident_address,
            x_coordinate_state_plane, y_coordinate_state_plane
        ORDER BY closed_date DESC NULLS LAST, unique_key NULLS LAST, status NULLS LAST, borough NULLS LAST
    ) = 1
)
SELECT year(created_date) AS report_year, borough, agency, complaint_type AS problem,
       count(unique_key) AS total_requests, count(*) FILTER (status = 'Closed') AS closed_requests,
       avg(date_sub('hour', created_date, closed_date)) AS avg_resolution_hours
FROM kept GROUP BY ALL
