-- The yards of each play whose current result is valid.
SELECT play_id, yards, received_at
FROM play_results
QUALIFY row_number() OVER (PARTITION BY play_id ORDER BY result_id DESC) = 1 AND yards BETWEEN -99 AND 99
