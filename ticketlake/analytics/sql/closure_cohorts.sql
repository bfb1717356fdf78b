WITH incidents AS (
    SELECT created_date, agency, CASE WHEN max(closed_date) >= created_date THEN max(closed_date) END AS closed
    FROM ${tickets} WHERE created_date IS NOT NULL
    GROUP BY created_date, problem, problem_detail, additional_details, agency, incident_address,
             x_coordinate_state_plane, y_coordinate_state_plane
)
SELECT date_trunc('month', created_date)::DATE AS report_month, agency, count(*) AS incidents,
       100 * count(*) FILTER (date_diff('month', created_date, closed) = 0) / count(*) AS same_month_pct,
       100 * count(*) FILTER (closed <= created_date + INTERVAL 24 HOUR) / count(*) AS day_pct,
       100 * count(*) FILTER (closed <= created_date + INTERVAL 168 HOUR) / count(*) AS week_pct,
       100 * count(*) FILTER (closed <= created_date + INTERVAL 720 HOUR) / count(*) AS thirty_day_pct
FROM incidents GROUP BY ALL
