WITH positions AS (
    SELECT x_coordinate_state_plane AS x, y_coordinate_state_plane AS y, council_district, count(*) AS n
    FROM landed_requests WHERE x > 0 AND y > 0 GROUP BY ALL
),
sites AS (
    SELECT x AS site_x, y AS site_y, council_district AS filled_district
    FROM positions WHERE filled_district IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY x, y ORDER BY n DESC, council_district) = 1
),
nearest AS (
    SELECT x, y, sites.*, (x - site_x)::DOUBLE ** 2 + (y - site_y)::DOUBLE ** 2 AS squared
    FROM positions, sites WHERE council_district IS NULL
    QUALIFY row_number() OVER (PARTITION BY x, y ORDER BY squared, site_x, site_y) = 1
)
SELECT unique_key AS ticket_id, file_month, x_coordinate_state_plane, y_coordinate_state_plane, site_x, site_y,
       filled_district, sqrt(squared) AS distance_feet
FROM landed_requests LEFT JOIN nearest ON x = x_coordinate_state_plane AND y = y_coordinate_state_plane
WHERE council_district IS NULL
