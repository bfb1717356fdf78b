WITH daily AS (
    SELECT problem, created_date::DATE AS report_day, count(*) AS request_count,
           count(DISTINCT incident_address) AS address_count
    FROM ${tickets} WHERE problem IS NOT NULL AND created_date IS NOT NULL GROUP BY ALL
),
compared AS (
    SELECT *, (SELECT coalesce(sum(request_count), 0) FROM daily b
               WHERE b.problem = d.problem
                 AND b.report_day BETWEEN d.report_day - 28 AND d.report_day - 1) / 28 AS baseline
    FROM daily d
)
SELECT problem, report_day, request_count, baseline, request_count / nullif(baseline, 0) AS spike_ratio, address_count
FROM compared WHERE request_count >= 3 AND request_count > 4 * baseline
