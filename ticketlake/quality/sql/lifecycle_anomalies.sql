SELECT agency, check_name, count(*) FILTER (flagged) AS flagged_rows, 100 * flagged_rows / count(*) AS flagged_pct
FROM (
    SELECT agency, closed_date < created_date AS closed_before_created, closed_date = created_date AS closed_instantly,
           closed_date >= TIMESTAMP '2026-03-15' AS closed_in_future,
           status = 'Closed' AND closed_date IS NULL AS closed_without_date,
           status IS DISTINCT FROM 'Closed' AND closed_date IS NOT NULL AS dated_but_not_closed
    FROM landed_requests
) UNPIVOT INCLUDE NULLS (flagged FOR check_name IN (COLUMNS(* EXCLUDE (agency))))
GROUP BY agency, check_name
