-- Wind bearings by falling frequency.
-- uses: encode_compass
SELECT
    (row_number() OVER (ORDER BY count(*) DESC, wind_direction_clean))::INTEGER AS frequency_rank,
    wind_direction_clean,
    count(*) AS n_rows
FROM encode_compass
GROUP BY wind_direction_clean
