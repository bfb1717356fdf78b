WITH everything AS (
    SELECT *, [translate(regexp_replace(t, '^ +| +$', '', 'g'), 'abcdefghijklmnopqrstuvwxyz',
               'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
               FOR t IN [agency, complaint_type, descriptor]] AS loose_key
    FROM (SELECT agency, complaint_type, descriptor, count(*) AS row_count, min(created_date) AS first_created,
                 max(created_date) AS last_created
          FROM landed_requests GROUP BY ALL
          UNION ALL BY NAME FROM agency_complaint_details)
),
entries AS (FROM everything WHERE row_count IS NULL),
listed AS (SELECT agency, complaint_type, descriptor, count(public_view) AS views FROM entries GROUP BY ALL)
SELECT agency, complaint_type AS problem, descriptor AS problem_detail,
       CASE WHEN agency IS NULL OR complaint_type IS NULL OR descriptor IS NULL THEN 'null_key'
            WHEN views = 0 THEN 'no_value'
            WHEN EXISTS (FROM entries e WHERE e.loose_key = k.loose_key) THEN 'spelling'
            ELSE 'unlisted' END AS reason,
       row_count, first_created, last_created
FROM everything k LEFT JOIN listed USING (agency, complaint_type, descriptor)
WHERE row_count > 0 AND coalesce(views, 0) = 0
