WITH reloaded AS (
    FROM landed_requests WHERE file_month NOT BETWEEN DATE '2020-01-01' AND DATE '2026-03-01'
    UNION ALL BY NAME
    FROM ${typed_source} WHERE file_month IS NOT NULL),
figures AS (
    SELECT side, year(created_date) AS report_year, agency, count(ticket_id) AS total_requests,
           count(*) FILTER (status = 'Closed') AS closed_requests,
           100 * closed_requests / nullif(total_requests, 0) AS closure_rate_pct,
           avg(date_sub('hour', created_date, closed_date)) AS avg_resolution_hours
    FROM (SELECT 'now' AS side, * FROM ${kept_tickets}
          UNION ALL BY NAME
          SELECT 'reloaded' AS side, * FROM (WITH landed_requests AS (FROM reloaded) FROM ${kept_tickets}))
    GROUP BY side, report_year, agency)
SELECT report_year, agency,
       max(COLUMNS('_requests$|_pct$|_hours$')) FILTER (side = 'now') AS "\0_now",
       max(COLUMNS('_requests$|_pct$|_hours$')) FILTER (side = 'reloaded') AS "\0_reloaded"
FROM figures
GROUP BY report_year, agency
