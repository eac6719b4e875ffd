-- Each pair of play and yards once.
SELECT DISTINCT play_id, yards FROM tracking
