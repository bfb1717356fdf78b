WITH cells AS (
    SELECT cell_x, cell_y, sum(n)::BIGINT AS request_count,
           first(problem ORDER BY n DESC, problem) FILTER (problem IS NOT NULL) AS top_problem,
           coalesce(max(n) FILTER (problem IS NOT NULL), 0) AS top_problem_rows
    FROM (SELECT x // 1000 AS cell_x, y // 1000 AS cell_y, problem, count(*) AS n FROM ${placed_tickets} GROUP BY ALL)
    GROUP BY ALL
)
SELECT c.*, (c.request_count + coalesce(sum(o.request_count), 0))::BIGINT AS area_requests,
       c.request_count > coalesce(max(o.request_count), 0) AS is_peak
FROM cells c LEFT JOIN cells o ON greatest(abs(o.cell_x - c.cell_x), abs(o.cell_y - c.cell_y)) = 1
GROUP BY c.cell_x, c.cell_y, c.request_count, c.top_problem, c.top_problem_rows
