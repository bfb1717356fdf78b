WITH cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM landed_requests) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
counted AS (SELECT column_name, cell, count(*) AS n FROM cells GROUP BY ALL)
SELECT column_name, coalesce(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS null_rows, count(cell) AS distinct_values,
       first(cell ORDER BY n DESC, cell) FILTER (cell IS NOT NULL) AS top_value,
       coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_rows, max(length(cell)) AS max_length,
       coalesce(sum(n) FILTER (cell LIKE ' %' OR cell LIKE '% '), 0)::BIGINT AS padded_rows
FROM (SELECT column_name FROM (DESCRIBE landed_requests) WHERE column_type = 'VARCHAR')
LEFT JOIN counted USING (column_name)
GROUP BY column_name
