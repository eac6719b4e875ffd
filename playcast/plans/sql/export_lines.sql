-- Each export line's unquoted fields and its status.
-- uses: export_columns
WITH split AS (
    SELECT
        *,
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS raw,
        [
            nullif(nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), ''), 'NA') FOR field IN raw
        ] AS fields,
        (SELECT list(column_type ORDER BY place) FROM export_columns) AS types,
        (SELECT string_agg(column_name, ',' ORDER BY place) FROM export_columns) AS header_line
    FROM tracking_csv
)
SELECT file_name, line_text, fields, CASE
    WHEN line_text IN ('', header_line) THEN 'skipped'
    WHEN len(raw) != 38 OR array_to_string(raw, ',') != line_text THEN 'bad_shape'
    WHEN fields[1] IS NULL OR fields[2] IS NULL THEN 'missing_id'
    WHEN list_bool_and([
        field IS NULL OR CASE types[place]
            WHEN 'INTEGER' THEN regexp_full_match(field, '[+-]?[0-9]+') AND try_cast(field AS INTEGER) IS NOT NULL
            WHEN 'BIGINT' THEN regexp_full_match(field, '[+-]?[0-9]+') AND try_cast(field AS BIGINT) IS NOT NULL
            WHEN 'DOUBLE' THEN regexp_full_match(field, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                AND isfinite(try_cast(field AS DOUBLE)) IS TRUE
            ELSE true
        END
        FOR field, place IN fields
    ]) THEN 'accepted'
    ELSE 'bad_number'
END AS status
FROM split
