SELECT file_month,
    CASE WHEN regexp_full_match(COLUMNS('^(created|closed)_date$'),
                                '[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3])(:[0-5][0-9]){2}[.][0-9]{3}')
              AND COLUMNS('^(created|closed)_date$') >= '0001'
         THEN try_cast(COLUMNS('^(created|closed)_date$') AS TIMESTAMP) END,
    nullif(nullif(nullif(COLUMNS(['unique_key', 'agency', 'complaint_type', 'status', 'incident_zip',
                                  'incident_address', 'resolution_description']), 'NA'), 'N/A'), ''),
    try_cast(regexp_extract(s.council_district, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS council_district,
    nullif(nullif(try_cast(regexp_extract(s.latitude, '^ *([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?) *$', 1)
                           AS DOUBLE), 'inf'), '-inf') AS latitude,
    nullif(s.unique_key, '') AS raw_unique_key, nullif(s.created_date, '') AS raw_created_date,
    nullif(s.council_district, '') AS raw_council_district, nullif(s.latitude, '') AS raw_latitude
FROM ${source_by_month} s WHERE file_month IS NOT NULL
