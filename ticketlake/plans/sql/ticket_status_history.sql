WITH versions AS (
    SELECT *, lag(struct_pack(status, agency)) OVER (PARTITION BY unique_key ORDER BY pulled_at, update_id)
              IS DISTINCT FROM struct_pack(status, agency) AS starts
    FROM (SELECT DISTINCT unique_key, pulled_at, update_id, status, agency FROM request_updates
          WHERE unique_key IS NOT NULL)
),
periods AS (
    SELECT unique_key AS ticket_id, period_no, status, agency, min(pulled_at) AS valid_from, count(*) AS version_count
    FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY unique_key ORDER BY pulled_at, update_id) AS period_no
          FROM versions)
    GROUP BY ALL
)
SELECT ticket_id, period_no, status, agency, valid_from,
       lead(valid_from) OVER (PARTITION BY ticket_id ORDER BY period_no) AS valid_to, valid_to IS NULL AS is_current,
       version_count
FROM periods
