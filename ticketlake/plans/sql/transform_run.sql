WITH records AS ${lookup_records}, kept AS ${kept_tickets}, failures AS ${staging_tests},
built(step, row_count) AS (
    SELECT 'agency_lookup', count(*) FROM records WHERE file_name = 'agency_details.csv'
    UNION ALL SELECT 'housing_lookup', count(*) FROM records WHERE file_name = 'housing_details.csv'
    UNION ALL SELECT 'staging', count(*) FROM landed_requests
    UNION ALL SELECT 'intermediate', count(*) FROM kept
    UNION ALL SELECT 'monthly_report', count(*) FROM (
        SELECT DISTINCT date_trunc('month', created_date), borough, agency, problem, coalesce(public_view, 'Unknown')
        FROM kept LEFT JOIN ${revised_public_views} USING (agency, problem, problem_detail))
    UNION ALL SELECT 'annual_report', count(*) FROM ${report_annual}
),
tested(step, row_count) AS (
    SELECT 'unique_ticket_id', count(*) FROM failures WHERE test_name = 'unique_ticket_id'
    UNION ALL SELECT 'not_null_ticket_id', count(*) FROM landed_requests WHERE unique_key IS NULL
    UNION ALL SELECT 'not_null_created_date', count(*) FROM landed_requests WHERE created_date IS NULL
)
SELECT *, 'built' AS outcome FROM built UNION ALL SELECT *, if(row_count = 0, 'pass', 'fail') FROM tested
