SELECT selection_id, NOT EXISTS (FROM landed_requests) AS report_empty,
       (SELECT coalesce(list(DISTINCT agency ORDER BY agency), []) FROM landed_requests WHERE agency IS NOT NULL)
           AS agency_options,
       date_trunc('month', min(created_date))::DATE AS first_month,
       date_trunc('month', max(created_date))::DATE AS last_month
FROM dashboard_selections s
LEFT JOIN landed_requests r
    ON s.report_level = 'Monthly' AND (coalesce(len(s.agencies), 0) = 0 OR list_contains(s.agencies, r.agency))
GROUP BY selection_id
