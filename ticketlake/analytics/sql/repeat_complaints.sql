WITH considered AS (
    FROM ${tickets}
    WHERE borough IS NOT NULL AND incident_address IS NOT NULL AND problem IS NOT NULL AND created_date IS NOT NULL
),
closings AS (
    SELECT c.agency, c.problem,
           CASE WHEN n.created_date <= c.closed_date + INTERVAL 720 HOUR
                THEN date_sub('hour', c.closed_date, n.created_date) END AS gap
    FROM (FROM considered WHERE closed_date >= created_date) c
    ASOF LEFT JOIN considered n ON n.borough = c.borough AND n.incident_address = c.incident_address
                                AND n.problem = c.problem AND c.closed_date < n.created_date
)
SELECT agency, problem, count(*) AS closed_rows, count(gap) AS recurring_rows,
       100 * count(gap) / count(*) AS recurring_pct, avg(gap) AS avg_hours_to_repeat
FROM closings GROUP BY ALL
