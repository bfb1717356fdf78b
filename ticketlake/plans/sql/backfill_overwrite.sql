WITH old AS (
    SELECT file_month, count(*) AS n, count(*) FILTER (status = 'Closed') AS closed FROM landed_requests GROUP BY 1
),
new AS (
    SELECT file_month, count(*) AS n, count(*) FILTER (status = 'Closed') AS closed, count(created_date) AS dated,
           count(*) FILTER (x_coordinate_state_plane IS NOT NULL AND y_coordinate_state_plane IS NOT NULL
                            AND latitude IS NOT NULL AND longitude IS NOT NULL) AS placed
    FROM ${typed_source} GROUP BY 1
)
SELECT file_month, coalesce(old.n, 0) AS rows_before, coalesce(new.n, 0) AS rows_after,
       coalesce(old.closed, 0) AS closed_before, coalesce(new.closed, 0) AS closed_after,
       coalesce(dated, 0) AS dated_rows, coalesce(placed, 0) AS placed_rows
FROM ${covered_months} LEFT JOIN old USING (file_month) LEFT JOIN new USING (file_month)
