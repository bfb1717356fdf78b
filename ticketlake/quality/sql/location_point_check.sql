SELECT borough,
       CASE WHEN location IS NULL THEN 'no_location'
            WHEN location_lat IS NULL THEN 'invalid'
            WHEN latitude IS NULL OR longitude IS NULL OR isnan(latitude) OR isnan(longitude) THEN 'no_degrees'
            WHEN abs(location_lon - longitude) <= 1e-6 AND abs(location_lat - latitude) <= 1e-6 THEN 'agrees'
            WHEN abs(location_lat - longitude) <= 1e-6 AND abs(location_lon - latitude) <= 1e-6 THEN 'swapped'
            ELSE 'differs' END AS verdict,
       count(*) AS row_count, 100 * count(*) / sum(count(*)) OVER (PARTITION BY borough) AS share_pct
FROM ${located_tickets} GROUP BY borough, verdict
