WITH chosen AS (
    SELECT s.selection_id, r.*
    FROM dashboard_selections s
    LEFT JOIN ${report_monthly} r ON (coalesce(len(s.agencies), 0) = 0 OR list_contains(s.agencies, r.agency))
        AND r.report_month BETWEEN coalesce(s.start_date, '-infinity') AND coalesce(s.end_date, 'infinity')
    WHERE s.report_level = 'Monthly'
)
SELECT selection_id, 'kpi' AS panel, 1::BIGINT AS sort_no, NULL::DATE AS report_month, NULL::VARCHAR AS borough,
       coalesce(sum(total_requests), 0)::BIGINT AS total_requests, avg(avg_resolution_hours) AS avg_resolution_hours
FROM chosen GROUP BY selection_id
UNION ALL
SELECT selection_id, 'over_time', row_number() OVER (PARTITION BY selection_id ORDER BY report_month), report_month,
       NULL, sum(total_requests)::BIGINT, NULL
FROM chosen WHERE report_month IS NOT NULL GROUP BY selection_id, report_month
UNION ALL
SELECT selection_id, 'by_borough', row_number() OVER (PARTITION BY selection_id
         ORDER BY sum(total_requests) DESC, borough),
       NULL, borough, sum(total_requests)::BIGINT, NULL
FROM chosen WHERE borough IS NOT NULL GROUP BY selection_id, borough
