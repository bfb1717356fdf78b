WITH items AS (
    SELECT DISTINCT struct_pack(borough, incident_address, m := date_trunc('month', created_date)) AS basket, problem
    FROM ${tickets}
    WHERE borough IS NOT NULL AND incident_address IS NOT NULL AND problem IS NOT NULL AND created_date IS NOT NULL
),
counted AS (SELECT *, count(*) OVER (PARTITION BY problem) AS n FROM items)
SELECT a.problem AS problem_a, b.problem AS problem_b, count(*) AS both_count, a.n AS a_count, b.n AS b_count,
       count(*) / a.n AS a_to_b, count(*) / b.n AS b_to_a,
       count(*) * (SELECT count(DISTINCT basket) FROM items) / (a.n * b.n) AS lift
FROM counted a JOIN counted b ON a.basket = b.basket AND a.problem < b.problem
GROUP BY a.problem, b.problem, a.n, b.n HAVING count(*) >= 2
