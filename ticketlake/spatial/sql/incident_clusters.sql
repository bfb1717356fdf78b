WITH RECURSIVE reports AS (
    SELECT ticket_id, problem, created_date, x, y
    FROM ${placed_tickets} WHERE ticket_id IS NOT NULL AND problem IS NOT NULL AND created_date IS NOT NULL
),
links AS (
    SELECT DISTINCT t.ticket_id AS a, o.ticket_id AS b
    FROM reports t JOIN reports o ON o.problem = t.problem
        AND o.created_date BETWEEN t.created_date - INTERVAL 1 HOUR AND t.created_date + INTERVAL 1 HOUR
    WHERE (t.x - o.x) ** 2 + (t.y - o.y) ** 2 <= 300 * 300
),
reachable(ticket_id, other) AS (FROM links UNION SELECT ticket_id, b FROM reachable JOIN links ON a = other)
SELECT ticket_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reachable GROUP BY ticket_id
