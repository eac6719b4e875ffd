-- The number behind each spelling of a wind speed.
-- uses: finite_rows
SELECT
    wind_speed,
    regexp_replace(replace(lower(wind_speed), 'mph', ''), '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS reading,
    [
        try_cast(regexp_extract(piece, '^[\pZ\t-\r\x{85}]*([0-9]{1,6})[\pZ\t-\r\x{85}]*$', 1) AS INTEGER)
        FOR piece IN string_split_regex(reading, if(reading LIKE '%-%', '-', '[\pZ\t-\r\x{85}]+'))
    ] AS numbers,
    coalesce(CASE
        WHEN reading LIKE '%-%' THEN (numbers[1] + numbers[2]) / 2
        WHEN reading LIKE '%gusts up to%' THEN (numbers[1] + numbers[-1]) / 2
        WHEN regexp_full_match(reading, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND isfinite(try_cast(reading AS DOUBLE)) THEN try_cast(reading AS DOUBLE)
    END, -1) AS wind_speed_clean
FROM (SELECT DISTINCT wind_speed FROM finite_rows)
