WITH records AS ${csv_records},
months AS (
    SELECT r.file_name, r.record_no, file_month
    FROM records r JOIN records h ON h.file_name = r.file_name AND h.record_no = 0
    JOIN ${covered_months}
        ON strftime(file_month, '%Y-%m-') = left(r.cells[list_position(h.cells, 'created_date')], 8)
),
stored AS (FROM ${convert_csv_files} LEFT JOIN months USING (file_name, record_no))
SELECT file_name,
       CASE WHEN cut_off THEN 'refused' WHEN record_count = 0 THEN 'empty'
            WHEN file_month IS NULL THEN 'set_aside' ELSE 'published' END AS outcome,
       file_month, record_count AS file_records, count(record_no) AS row_count, count(unique_key) AS id_rows,
       count(created_date) AS dated_rows, max(created_date) AS last_created
FROM ${validate_csv_files} LEFT JOIN stored USING (file_name) GROUP BY ALL
