WITH usual AS (
    SELECT incident_zip, borough AS filled_borough, count(*) AS support_rows,
           100 * count(*) / sum(count(*)) OVER (PARTITION BY incident_zip) AS support_pct
    FROM landed_requests WHERE borough <> 'Unspecified' GROUP BY incident_zip, borough
    QUALIFY row_number() OVER (PARTITION BY incident_zip ORDER BY count(*) DESC, borough) = 1
)
SELECT unique_key AS ticket_id, incident_zip, borough, filled_borough, support_rows, support_pct
FROM landed_requests LEFT JOIN usual USING (incident_zip)
WHERE borough IS NULL OR borough = 'Unspecified'
