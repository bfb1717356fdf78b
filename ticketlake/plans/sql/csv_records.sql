-- The unquoted cells of each record in the files that are not cut off; the header is record 0.
WITH lines AS (
    SELECT *, length(line) - length(replace(line, '"', '')) AS quotes,
           (sum(quotes) OVER (PARTITION BY file_name ORDER BY line_no) - quotes) % 2 = 1 AS continues
    FROM extract_lines
    QUALIFY sum(quotes) OVER (PARTITION BY file_name) % 2 = 0
),
numbered AS (
    SELECT *, count(*) FILTER (NOT continues) OVER (PARTITION BY file_name ORDER BY line_no) - 1 AS record_no
    FROM lines WHERE continues OR line <> ''
)
SELECT file_name, record_no,
       [CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"') ELSE cell END
        FOR cell IN regexp_extract_all(string_agg(line, chr(10) ORDER BY line_no) || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)
       ] AS cells
FROM numbered GROUP BY file_name, record_no
