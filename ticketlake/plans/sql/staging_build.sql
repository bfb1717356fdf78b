SELECT * EXCLUDE (location, file_month) REPLACE (
           x_coordinate_state_plane::DECIMAL(38, 9) AS x_coordinate_state_plane,
           y_coordinate_state_plane::DECIMAL(38, 9) AS y_coordinate_state_plane,
           try_cast(latitude::VARCHAR AS DECIMAL(38, 9)) AS latitude,
           try_cast(longitude::VARCHAR AS DECIMAL(38, 9)) AS longitude),
       created_date::DATE AS created_day
FROM ${located_tickets}
