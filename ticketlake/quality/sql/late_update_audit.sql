SELECT pulled_at::DATE AS pull_day, count(*) AS delivered_rows, count(DISTINCT update_id) AS update_count,
       count(DISTINCT update_id) FILTER (clock > pulled_at + INTERVAL 1 HOUR) AS over_hour,
       count(DISTINCT update_id) FILTER (clock > pulled_at + INTERVAL 24 HOUR) AS over_day,
       count(DISTINCT update_id) FILTER (clock > pulled_at + INTERVAL 168 HOUR) AS over_week,
       max(date_sub('minute', pulled_at, clock)) AS max_delay_minutes
FROM (SELECT *, max(pulled_at) OVER (ORDER BY update_id) AS clock FROM request_updates)
GROUP BY pull_day
