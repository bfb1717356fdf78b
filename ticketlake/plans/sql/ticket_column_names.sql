-- The names of the ticket columns, one per row.
SELECT column_name AS name FROM (DESCRIBE source_requests)
