-- The compass letters and bearing of each spelling of a wind direction.
-- uses: finite_rows
SELECT
    wind_direction,
    regexp_replace(lower(wind_direction), '[[:punct:]]', '', 'g').replace('from', '').replace(' ', '')
        .replace('north', 'n').replace('south', 's').replace('west', 'w').replace('east', 'e') AS compass,
    coalesce(
        (list_position(string_split('n nne ne ene e ese se sse s ssw sw wsw w wnw nw nnw', ' '), compass) - 1) / 8,
        (2 * list_position(string_split('nen nee see ses sws sww nww nwn', ' '), compass) - 1) / 8,
        -1
    ) AS wind_direction_clean
FROM (SELECT DISTINCT wind_direction FROM finite_rows)
