-- All source rows typed, with their covered month or null.
SELECT file_month,
    CASE WHEN regexp_full_match(COLUMNS('_date$'),
          '[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3])(:[0-5][0-9]){2}[.][0-9]{3}')
         AND COLUMNS('_date$') >= '0001' THEN try_cast(COLUMNS('_date$') AS TIMESTAMP) END,
    try_cast(regexp_extract(COLUMNS('_district$|_plane$'), '^ *([+-]?[0-9]+) *$', 1) AS BIGINT),
    nullif(nullif(try_cast(regexp_extract(COLUMNS('itude$'),
                '^ *([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?) *$', 1)
                           AS DOUBLE), 'inf'), '-inf'),
    nullif(nullif(nullif(
        COLUMNS(lambda c: NOT regexp_matches(c, '_date$|_district$|_plane$|itude$|^file_month$')), 'NA'), 'N/A'), '')
FROM ${source_by_month}
