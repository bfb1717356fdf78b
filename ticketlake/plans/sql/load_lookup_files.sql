SELECT replace(file_name, '_details.csv', '') AS lookup, * EXCLUDE (file_name), count(*) AS copies
FROM ${lookup_records}
WHERE file_name = 'agency_details.csv' AND agency IS NOT NULL
    OR file_name = 'housing_details.csv' AND problem IS NOT NULL
GROUP BY ALL
