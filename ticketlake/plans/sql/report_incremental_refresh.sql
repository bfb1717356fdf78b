WITH latest AS ${latest_versions},
touched AS (
    SELECT created_date FROM latest UNION SELECT created_date FROM landed_requests SEMI JOIN latest USING (unique_key)
),
kept AS (
    SELECT *
    FROM ${merged_lake}
    QUALIFY row_number() OVER (
        PARTITION BY created_date, complaint_type, descriptor, descriptor_2, agency, incident_address,
            x_coordinate_state_plane, y_coordinate_state_plane
        ORDER BY closed_date DESC NULLS LAST, unique_key NULLS LAST, status NULLS LAST, borough NULLS LAST
    ) = 1
),
figures AS (
    SELECT date_trunc('month', created_date)::DATE AS report_month, borough, agency, complaint_type AS problem,
           count(unique_key) AS total_requests, count(*) FILTER (status = 'Closed') AS closed_requests,
           avg(date_sub('hour', created_date, closed_date)) AS avg_resolution_hours
    FROM kept GROUP BY ALL
)
SELECT *, EXISTS (FROM touched WHERE date_trunc('month',
           created_date)::DATE IS NOT DISTINCT FROM report_month) AS refreshed
FROM figures
