WITH monthly AS (
    SELECT agency, problem, date_trunc('month', created_date)::DATE AS m, avg(resolution_hours) AS mean
    FROM ${resolved_tickets} GROUP BY ALL
),
fitted AS (
    SELECT agency, problem, count(*) AS month_count, min(m) AS first_month, max(m) AS last_month,
           avg(mean) AS mean_hours,
           12 * regr_slope(mean, date_diff('month', DATE '2020-01-01', m)) AS slope
    FROM monthly GROUP BY ALL HAVING count(*) >= 3
)
SELECT * EXCLUDE (slope), if(abs(slope) < 1e-6, 0, slope) AS hours_per_year FROM fitted
