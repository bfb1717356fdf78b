WITH resolved AS ${resolved_tickets},
fences AS (
    SELECT agency, problem, 4 * h[(3 * len(h) + 3) // 4] - 3 * h[(len(h) + 3) // 4] AS fence_hours
    FROM (SELECT agency, problem, list_sort(list(resolution_hours)) AS h FROM resolved GROUP BY ALL) WHERE len(h) >= 8
)
SELECT ticket_id, r.agency, r.problem, created_date, resolution_hours, fence_hours
FROM resolved r JOIN fences f ON f.agency IS NOT DISTINCT FROM r.agency AND f.problem IS NOT DISTINCT FROM r.problem
WHERE resolution_hours > fence_hours
