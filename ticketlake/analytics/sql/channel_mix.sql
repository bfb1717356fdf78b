SELECT year(created_date) AS report_year, borough, count(*) FILTER (open_data_channel_type = 'PHONE') AS phone_rows,
       count(*) FILTER (open_data_channel_type = 'ONLINE') AS online_rows,
       count(*) FILTER (open_data_channel_type = 'MOBILE') AS mobile_rows,
       count(*) FILTER (coalesce(open_data_channel_type, '') NOT IN ('PHONE', 'ONLINE', 'MOBILE')) AS other_rows,
       count(*) AS request_count, 100 * (online_rows + mobile_rows) / request_count AS digital_pct
FROM landed_requests GROUP BY report_year, borough
