-- Tickets with the longitude and latitude of their location text, null unless it is a valid point.
WITH number AS (SELECT '([+-]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?)' AS n),
matched AS (
    SELECT t.*, '^ *[Pp][Oo][Ii][Nn][Tt] *[(] *' || n || ' +' || n || ' *[)] *$' AS pattern,
           try_cast(regexp_extract(location, pattern, 1) AS DOUBLE) AS lon,
           try_cast(regexp_extract(location, pattern, 2) AS DOUBLE) AS lat,
           isfinite(lon) AND lat BETWEEN -90 AND 90 AS valid
    FROM ${tickets} t, number
)
SELECT * EXCLUDE (pattern, lon, lat, valid), if(valid, lon, NULL) AS location_lon, if(valid, lat, NULL) AS location_lat
FROM matched
