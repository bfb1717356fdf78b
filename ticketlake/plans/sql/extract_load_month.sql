-- The empty first branch gives the lake's column order.
SELECT * FROM landed_requests WHERE false
UNION ALL BY NAME
SELECT * FROM ${typed_source} WHERE file_month = DATE '2026-01-01'
