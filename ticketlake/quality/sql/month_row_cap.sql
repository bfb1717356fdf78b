WITH numbered AS (
    SELECT file_month, unique_key, row_number() OVER (PARTITION BY file_month ORDER BY unique_key NULLS LAST) AS place
    FROM ${source_by_month} WHERE file_month IS NOT NULL
)
SELECT file_month, row_limit::BIGINT AS row_limit, count(*) AS source_rows,
       count(*) FILTER (place <= row_limit) AS kept_rows, count(*) FILTER (place > row_limit) AS dropped_rows,
       kept_rows = row_limit AS cap_reached, max(unique_key) FILTER (place <= row_limit) AS last_key
FROM (SELECT *, unnest([10, 1000, 1000000]) AS row_limit FROM numbered)
GROUP BY file_month, row_limit
