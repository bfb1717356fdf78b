-- The lake after a full backfill without overwriting.
WITH pending AS (SELECT file_month FROM ${pending_months})
SELECT *, false AS loaded FROM landed_requests WHERE file_month NOT IN (FROM pending)
UNION ALL BY NAME
SELECT *, true AS loaded FROM ${typed_source} WHERE file_month IN (FROM pending)
