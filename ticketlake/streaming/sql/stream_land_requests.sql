SELECT file_month, count(*) AS row_count, count(unique_key) AS id_rows, count(created_date) AS dated_rows,
       count(council_district) AS district_rows
FROM ${typed_source} GROUP BY file_month
