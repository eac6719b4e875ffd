-- The kinds of value in each export column, and the type that holds them all.
-- uses: export_columns, export_lines
SELECT
    column_name,
    count(*) FILTER (kind = 'missing') AS n_missing,
    count(*) FILTER (kind = 'integer') AS n_integer,
    count(*) FILTER (kind = 'decimal') AS n_decimal,
    count(*) FILTER (kind = 'text') AS n_text,
    CASE
        WHEN column_name = 'wind_speed' OR n_text > 0 THEN 'string'
        WHEN n_decimal > 0 THEN 'double'
        WHEN n_integer > 0 THEN 'bigint'
        ELSE 'string'
    END AS inferred_type
FROM export_columns
LEFT JOIN (
    SELECT place, CASE
        WHEN field IS NULL THEN 'missing'
        WHEN regexp_full_match(field, '[+-]?[0-9]+') AND try_cast(field AS BIGINT) IS NOT NULL THEN 'integer'
        WHEN regexp_full_match(field, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND isfinite(try_cast(field AS DOUBLE)) THEN 'decimal'
        ELSE 'text'
    END AS kind
    FROM (
        SELECT unnest(range(1, 39)) AS place, unnest(fields) AS field
        FROM export_lines
        WHERE status NOT IN ('skipped', 'bad_shape')
    )
) USING (place)
GROUP BY column_name
