WITH reports AS (
    SELECT ticket_id, problem, created_date, x, y
    FROM ${placed_tickets} WHERE ticket_id IS NOT NULL AND problem IS NOT NULL AND created_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY created_date, x, y, problem) = 1
),
pairs AS (
    SELECT t.ticket_id, t.problem, f.created_date, f.ticket_id AS previous_ticket_id,
           sqrt((t.x - f.x) ** 2 + (t.y - f.y) ** 2) AS distance_feet,
           date_sub('second', f.created_date, t.created_date) AS gap_seconds
    FROM reports t JOIN reports f
        ON f.problem = t.problem AND f.created_date < t.created_date
            AND f.created_date >= t.created_date - INTERVAL 1 HOUR
    WHERE distance_feet <= 300
)
SELECT ticket_id, problem, count(*) AS forerunner_count,
       unnest(first(struct_pack(previous_ticket_id, distance_feet, gap_seconds)
                    ORDER BY created_date DESC, distance_feet, previous_ticket_id))
FROM pairs GROUP BY ticket_id, problem
