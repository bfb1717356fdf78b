WITH ranked AS (
    SELECT year(created_date) AS report_year, borough,
           row_number() OVER (PARTITION BY report_year, borough ORDER BY count(*) DESC, problem) AS rank_no,
           problem, count(*) AS request_count,
           100 * count(*) / sum(count(*)) OVER (PARTITION BY report_year, borough) AS share_pct
    FROM ${tickets} WHERE created_date IS NOT NULL AND borough IS NOT NULL AND problem IS NOT NULL
    GROUP BY report_year, borough, problem
)
SELECT r.*, p.rank_no AS previous_rank_no
FROM ranked r LEFT JOIN ranked p ON p.borough = r.borough AND p.problem = r.problem
    AND p.report_year = r.report_year - 1
WHERE r.rank_no <= 5
