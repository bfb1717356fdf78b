WITH served AS (
    SELECT unique_key, count(*) AS n, count(*) FILTER (status = 'Closed') AS closed,
           list_sort(list(DISTINCT struct_pack(status, closed_date))) AS states
    FROM ${typed_source} WHERE unique_key IS NOT NULL GROUP BY 1
),
stored AS (
    SELECT unique_key, count(*) AS n, count(*) FILTER (status = 'Closed') AS closed,
           list_sort(list(DISTINCT struct_pack(status, closed_date))) AS states
    FROM landed_requests WHERE unique_key IS NOT NULL GROUP BY 1
)
SELECT unique_key AS ticket_id,
       CASE WHEN stored.n IS NULL THEN 'not_landed' WHEN served.n IS NULL THEN 'withdrawn'
            WHEN served.closed > 0 AND stored.closed = 0 THEN 'closed_since' ELSE 'changed' END AS change_type,
       coalesce(served.n, 0) AS source_rows, coalesce(stored.n, 0) AS landed_rows
FROM served FULL JOIN stored USING (unique_key)
WHERE served.states IS DISTINCT FROM stored.states
