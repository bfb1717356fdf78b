SELECT agency, problem, row_number() OVER (PARTITION BY agency, problem ORDER BY row_count DESC, outcome) AS rank_no,
       outcome, row_count, 100 * row_count / sum(row_count) OVER (PARTITION BY agency, problem) AS share_pct
FROM (SELECT agency, problem, split_part(resolution_description, '.', 1) AS outcome, count(*) AS row_count
      FROM ${tickets} WHERE status = 'Closed' AND resolution_description IS NOT NULL GROUP BY ALL)
QUALIFY rank_no <= 3
