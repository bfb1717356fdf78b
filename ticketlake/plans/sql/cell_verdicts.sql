-- Every source cell, classed as null, token (a way to write null), bad (not typeable) or good.
WITH cells AS (
    FROM (SELECT row_number() OVER () AS row_no, * FROM source_requests)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
)
SELECT *, CASE
    WHEN cell IS NULL THEN 'null'
    WHEN cell IN ('NA', 'N/A', '') THEN 'token'
    WHEN CASE
        WHEN regexp_matches(column_name, '_date$') THEN
            regexp_full_match(cell, '[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3])(:[0-5][0-9]){2}[.][0-9]{3}')
            AND cell >= '0001' AND try_cast(cell AS TIMESTAMP) IS NOT NULL
        WHEN regexp_matches(column_name, '_district$|_plane$') THEN
            regexp_full_match(cell, ' *[+-]?[0-9]+ *') AND try_cast(cell AS BIGINT) IS NOT NULL
        WHEN regexp_matches(column_name, 'itude$') THEN
            regexp_full_match(cell, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
            AND isfinite(try_cast(cell AS DOUBLE))
        ELSE true END THEN 'good'
    ELSE 'bad' END AS verdict
FROM cells
