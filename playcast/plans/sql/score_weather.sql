-- Each history row's weather score.
-- uses: clean_rows
SELECT play_id, player_id, game_weather, weather_score
FROM clean_rows
WHERE batch_id IS NULL
