WITH counts AS (
    SELECT problem, file_month, count(*) AS n
    FROM (SELECT problem, date_trunc('month', created_date)::DATE AS file_month FROM ${kept_tickets})
    SEMI JOIN ${covered_months} USING (file_month) GROUP BY ALL
),
series AS (
    SELECT p.problem, m.file_month AS report_month, coalesce(n, 0) AS incidents
    FROM (SELECT DISTINCT problem FROM counts) p JOIN ${covered_months} m ON true
    LEFT JOIN counts c ON c.problem IS NOT DISTINCT FROM p.problem AND c.file_month = m.file_month
)
SELECT *, 100 * (incidents / nullif(lag(incidents) OVER w, 0) - 1) AS month_change_pct,
       100 * (incidents / nullif(lag(incidents, 12) OVER w, 0) - 1) AS year_change_pct,
       (sum(incidents) OVER (w ROWS 11 PRECEDING))::BIGINT AS trailing_year
FROM series WINDOW w AS (PARTITION BY problem ORDER BY report_month)
