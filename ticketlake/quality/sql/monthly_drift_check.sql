WITH counts AS (
    SELECT file_month AS origin, column_name, value, count(*) AS n
    FROM landed_requests UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        agency, complaint_type, descriptor, descriptor_2, location_type, borough, status, open_data_channel_type))
    GROUP BY ALL
),
sides AS (
    SELECT file_month, column_name, value, sum(if(origin = file_month, n, 0)) AS own,
           sum(if(origin < file_month, n, 0)) AS base
    FROM (SELECT DISTINCT file_month FROM landed_requests)
    JOIN counts ON origin BETWEEN file_month - INTERVAL 12 MONTH AND file_month
    GROUP BY ALL
),
totalled AS (
    SELECT *, (sum(own) OVER whole)::BIGINT AS row_count, (sum(base) OVER whole)::BIGINT AS baseline_rows
    FROM sides WINDOW whole AS (PARTITION BY file_month, column_name)
)
SELECT file_month, column_name, row_count, baseline_rows,
       sum(abs(own / row_count - base / nullif(baseline_rows, 0))) / 2 AS drift,
       if(baseline_rows > 0, count(*) FILTER (base = 0), NULL) AS new_values,
       if(baseline_rows > 0, sum(if(base = 0, own, 0))::BIGINT, NULL) AS new_rows,
       if(baseline_rows > 0, count(*) FILTER (own = 0), NULL) AS vanished_values
FROM totalled GROUP BY file_month, column_name, row_count, baseline_rows
