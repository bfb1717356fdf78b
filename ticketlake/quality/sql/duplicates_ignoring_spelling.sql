WITH keyed AS (
    SELECT *, [complaint_type, descriptor, descriptor_2, incident_address] AS texts,
           [translate(regexp_replace(regexp_replace(t, '[ \t\x{00a0}]+', ' ', 'g'), '^ | $', '', 'g'),
                      'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') FOR t IN texts] AS tidy_texts
    FROM landed_requests
)
SELECT year(created_date) AS report_year, agency, count(*) AS row_count,
       count(DISTINCT (texts, created_date, x_coordinate_state_plane, y_coordinate_state_plane)) AS exact_incidents,
       count(DISTINCT (tidy_texts, created_date, x_coordinate_state_plane,
               y_coordinate_state_plane)) AS loose_incidents,
       100 * (row_count - loose_incidents) / row_count AS duplicate_pct
FROM keyed GROUP BY report_year, agency
