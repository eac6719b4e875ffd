-- The score of each weather note.
-- uses: finite_rows
SELECT
    game_weather,
    CASE
        WHEN note LIKE '%climate controlled%' OR note LIKE '%indoor%' THEN 3
        WHEN note LIKE '%sun%' THEN 2
        WHEN note LIKE '%clear%' THEN 1
        WHEN note LIKE '%cloudy%' THEN -1
        WHEN note LIKE '%rain%' THEN -2
        WHEN note LIKE '%snow%' THEN -3
        ELSE 0
    END / if(note LIKE '%partly%', 2, 1) AS weather_score
FROM (SELECT DISTINCT game_weather, lower(game_weather) AS note FROM finite_rows)
