SELECT file_month, source_rows, landed_rows, coalesce(source_rows, 0) - coalesce(landed_rows, 0) AS difference,
       CASE WHEN source_rows IS NULL THEN if(landed_rows IS NULL, 'empty', 'no_source')
            WHEN landed_rows IS NULL THEN 'not_landed'
            ELSE if(difference = 0, 'matched', 'mismatch') END AS outcome
FROM ${covered_months}
LEFT JOIN (SELECT file_month, count(*) AS source_rows FROM ${source_by_month} GROUP BY 1) USING (file_month)
LEFT JOIN (SELECT file_month, count(*) AS landed_rows FROM landed_requests GROUP BY 1) USING (file_month)
