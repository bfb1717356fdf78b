WITH reports AS (
    SELECT *, created_date > lag(created_date) OVER (PARTITION BY borough, incident_address ORDER BY created_date)
              + INTERVAL 24 HOUR AS after_gap
    FROM ${distinct_updates}
    WHERE ticket_id IS NOT NULL AND created_date IS NOT NULL AND borough IS NOT NULL AND incident_address IS NOT NULL
)
SELECT borough, incident_address, min(created_date) AS first_created, max(created_date) AS last_created,
       count(DISTINCT ticket_id) AS ticket_count, count(DISTINCT problem) AS problem_count
FROM (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY borough, incident_address
        ORDER BY created_date) AS episode
      FROM reports)
GROUP BY borough, incident_address, episode
