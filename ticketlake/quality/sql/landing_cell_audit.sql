SELECT name AS column_name, count(*) FILTER (verdict = 'null') AS null_cells,
       count(*) FILTER (verdict = 'token') AS token_cells, count(*) FILTER (verdict = 'bad') AS bad_cells,
       count(*) FILTER (verdict = 'good') AS good_cells, min(cell) FILTER (verdict = 'bad') AS bad_example
FROM ${ticket_column_names} n LEFT JOIN ${cell_verdicts} v ON v.column_name = n.name
GROUP BY name
