-- The wind speed text as plain numbers, with fallbacks.
SELECT
    play_id,
    player_id,
    wind_speed,
    CASE
        WHEN regexp_full_match(trimmed, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND isfinite(try_cast(trimmed AS DOUBLE)) THEN try_cast(trimmed AS DOUBLE)
        ELSE -1
    END AS as_double,
    coalesce(if(regexp_full_match(trimmed, '[+-]?[0-9]+'), try_cast(trimmed AS INTEGER), NULL), 1) AS as_int
FROM (SELECT *, regexp_replace(wind_speed, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS trimmed FROM tracking)
