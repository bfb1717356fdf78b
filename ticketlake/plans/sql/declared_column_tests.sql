-- Each table gets one row of padding, so that the columns of an empty one are listed too.
WITH cells AS (
    SELECT 'staging' AS table_name, * FROM (
        SELECT COLUMNS(*)::VARCHAR FROM (FROM ${staging_build} UNION ALL BY NAME SELECT true AS padding)
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE padding)))
    UNION ALL
    SELECT 'intermediate' AS table_name, * FROM (
        SELECT COLUMNS(*)::VARCHAR FROM (FROM ${intermediate_build} UNION ALL BY NAME SELECT true AS padding)
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE padding)))
    UNION ALL
    SELECT 'monthly_report' AS table_name, * FROM (
        SELECT COLUMNS(*)::VARCHAR FROM (FROM ${report_monthly} UNION ALL BY NAME SELECT true AS padding)
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE padding)))
    UNION ALL
    SELECT 'annual_report' AS table_name, * FROM (
        SELECT COLUMNS(*)::VARCHAR FROM (FROM ${report_annual} UNION ALL BY NAME SELECT true AS padding)
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE padding)))
),
counts AS (SELECT table_name, column_name, value, count(*) - count(padding) AS n FROM cells GROUP BY ALL),
verdicts AS (
    SELECT table_name, column_name, 'not_null' AS test_name, sum(n) AS tested,
           sum(if(value IS NULL, n, 0)) AS failed, failed AS failing
    FROM counts GROUP BY table_name, column_name
    UNION ALL
    SELECT table_name, column_name, 'unique', sum(n), count(value) FILTER (n > 1),
           sum(if(value IS NOT NULL AND n > 1, n, 0))
    FROM counts WHERE column_name IN ('ticket_id', 'created_date', 'incident_address') GROUP BY table_name, column_name
)
SELECT table_name, column_name, test_name, tested::BIGINT AS tested_rows, failed::BIGINT AS failures,
       failing::BIGINT AS failing_rows, if(failed = 0, 'pass', 'fail') AS outcome
FROM verdicts
