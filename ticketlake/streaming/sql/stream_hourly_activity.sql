SELECT date_trunc('hour', pulled_at) AS window_start, agency, count(*) AS update_count,
       count(*) FILTER (status = 'Open') AS open_updates, count(*) FILTER (status = 'Closed') AS closed_updates,
       max(pulled_at) AS last_pulled_at
FROM ${distinct_updates} GROUP BY ALL
