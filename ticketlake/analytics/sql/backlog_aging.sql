SELECT agency, borough,
       CASE WHEN age < 7 THEN '0-6' WHEN age < 30 THEN '7-29' WHEN age < 90 THEN '30-89' WHEN age < 365 THEN '90-364'
            ELSE '365+' END AS age_band,
       count(*) AS open_rows, count(*) FILTER (due_date < today) AS past_due_rows, avg(age) AS avg_age_days,
       first(unique_key ORDER BY created_date, unique_key NULLS LAST) AS oldest_ticket_id
FROM (SELECT *, TIMESTAMP '2026-03-15' AS today, date_sub('day', created_date, today) AS age FROM landed_requests)
WHERE created_date < today AND status IS DISTINCT FROM 'Closed' AND (closed_date < today) IS NOT TRUE
GROUP BY ALL
