WITH dated AS (FROM landed_requests WHERE created_date IS NOT NULL),
grid AS (
    SELECT *, unnest(range(24)) AS hour_of_day
    FROM (SELECT agency, count(*) AS agency_rows, unnest(range(1, 8)) AS iso_weekday FROM dated GROUP BY agency)
)
SELECT g.agency, iso_weekday, hour_of_day, count(created_date) AS request_count,
       100 * request_count / agency_rows AS share_pct,
       avg(date_sub('hour', created_date, closed_date)) AS avg_resolution_hours
FROM grid g LEFT JOIN dated d
    ON d.agency IS NOT DISTINCT FROM g.agency AND isodow(created_date) = iso_weekday
        AND hour(created_date) = hour_of_day
GROUP BY g.agency, agency_rows, iso_weekday, hour_of_day
