WITH records AS ${csv_records},
cells AS (
    SELECT r.file_name, r.record_no, c.name, r.cells[list_position(h.cells, c.name)] AS cell
    FROM records r JOIN records h ON h.file_name = r.file_name AND h.record_no = 0, ${ticket_column_names} c
    WHERE r.record_no > 0
),
raw AS (
    SELECT file_name, record_no, unnest(cast_to_type(json_group_object(name, cell),
               (SELECT s FROM source_requests s LIMIT 0)))
    FROM cells GROUP BY file_name, record_no
)
SELECT file_name, record_no,
    CASE WHEN regexp_full_match(COLUMNS('_date$'),
          '[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3])(:[0-5][0-9]){2}[.][0-9]{3}')
         AND COLUMNS('_date$') >= '0001' THEN try_cast(COLUMNS('_date$') AS TIMESTAMP) END,
    try_cast(regexp_extract(COLUMNS('_district$|_plane$'), '^ *([+-]?[0-9]+) *$', 1) AS BIGINT),
    nullif(nullif(try_cast(regexp_extract(COLUMNS('itude$'),
                '^ *([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?) *$', 1)
                           AS DOUBLE), 'inf'), '-inf'),
    nullif(nullif(nullif(
        COLUMNS(lambda c: NOT regexp_matches(c, '_date$|_district$|_plane$|itude$|^file_name$|^record_no$')), 'NA'),
            'N/A'), '')
FROM raw
