WITH housing AS (
    SELECT *, date_trunc('month', created_date)::DATE AS m,
           date_diff('month', DATE '2020-01-01', m) - dense_rank() OVER (PARTITION BY bbl ORDER BY m) AS streak
    FROM ${tickets}
    WHERE bbl IS NOT NULL AND created_date IS NOT NULL
      AND 'Department of Housing Preservation and Development' IN (agency, agency_name)
)
SELECT bbl, min(m) AS first_month, max(m) AS last_month, count(DISTINCT m) AS month_count, count(*) AS request_count,
       count(DISTINCT problem) AS problem_count, count(*) FILTER (status IS DISTINCT FROM 'Closed') AS unclosed_rows
FROM housing GROUP BY bbl, streak HAVING month_count >= 3
