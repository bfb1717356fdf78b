WITH lake AS MATERIALIZED ${backfilled_lake},
touched AS (
    SELECT DISTINCT date_trunc('month', created_date)::DATE AS touched_month
    FROM (SELECT created_date FROM lake WHERE loaded
          UNION ALL
          SELECT created_date FROM landed_requests WHERE file_month = DATE '2026-03-01')),
report AS (WITH landed_requests AS (FROM lake) FROM ${report_monthly})
SELECT *, EXISTS (FROM touched WHERE touched_month IS NOT DISTINCT FROM report_month) AS rebuilt FROM report
