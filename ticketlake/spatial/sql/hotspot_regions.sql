WITH RECURSIVE busy AS (
    SELECT struct_pack(x := x // 500, y := y // 500) AS cell, count(*) AS n, sum(x) AS sum_x, sum(y) AS sum_y
    FROM ${placed_tickets} GROUP BY cell QUALIFY n >= avg(n) OVER ()
),
touching AS (
    SELECT a.cell AS a, b.cell AS b
    FROM busy a JOIN busy b ON abs(a.cell.x - b.cell.x) <= 1 AND abs(a.cell.y - b.cell.y) <= 1
),
reachable(cell, other) AS (FROM touching UNION SELECT cell, b FROM reachable JOIN touching ON a = other)
SELECT anchor.x AS anchor_x, anchor.y AS anchor_y, count(*) AS cell_count, sum(n)::BIGINT AS request_count,
       max(n) AS peak_requests, sum(sum_x) / sum(n) AS center_x, sum(sum_y) / sum(n) AS center_y
FROM busy JOIN (SELECT cell, min(other) AS anchor FROM reachable GROUP BY cell) USING (cell)
GROUP BY anchor
