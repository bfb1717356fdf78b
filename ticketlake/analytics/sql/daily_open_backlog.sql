WITH spans AS (
    SELECT agency, created_date::DATE AS opened, closed_date::DATE AS closed
    FROM landed_requests WHERE created_date IS NOT NULL AND (closed_date < created_date) IS NOT TRUE
),
grid AS (
    SELECT agency, DATE '2020-01-01' + unnest(range(DATE '2026-03-15' - DATE '2020-01-01'))::INTEGER AS report_day
    FROM (SELECT DISTINCT agency FROM spans)
)
SELECT g.agency, report_day, count(*) FILTER (opened = report_day) AS opened_rows,
       count(*) FILTER (closed = report_day) AS closed_rows, count(opened) - closed_rows AS backlog
FROM grid g LEFT JOIN spans s
    ON s.agency IS NOT DISTINCT FROM g.agency AND report_day BETWEEN opened AND coalesce(closed, 'infinity')
GROUP BY g.agency, report_day
