SELECT file_month, if(file_month < DATE '2023-01-01', 1, 2)::BIGINT AS published_by, count(*) AS row_count,
       count(DISTINCT unique_key) AS ticket_count, max(created_date) AS last_created
FROM ${typed_source} WHERE file_month IS NOT NULL GROUP BY file_month
