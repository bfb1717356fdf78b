WITH aged AS (
    SELECT agency, closed_date < TIMESTAMP '2026-03-15' AS closed,
           date_sub('day', created_date, if(closed, closed_date, TIMESTAMP '2026-03-15')) AS age_days
    FROM landed_requests WHERE created_date < TIMESTAMP '2026-03-15' AND (closed_date < created_date) IS NOT TRUE
),
steps AS (
    SELECT agency, age_days, count(*) AS closed_rows,
           (SELECT count(*) FROM aged o
                 WHERE o.agency IS NOT DISTINCT FROM a.agency AND o.age_days >= a.age_days) AS at_risk
    FROM aged a WHERE closed GROUP BY agency, age_days
)
SELECT agency, age_days, at_risk, closed_rows,
       product(1 - closed_rows / at_risk) OVER (PARTITION BY agency ORDER BY age_days) AS still_open
FROM steps
