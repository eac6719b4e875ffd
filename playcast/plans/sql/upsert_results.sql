-- Each play's current result.
SELECT play_id, result_id, yards, received_at, (yards BETWEEN -99 AND 99) IS TRUE AS is_valid
FROM play_results
QUALIFY row_number() OVER (PARTITION BY play_id ORDER BY result_id DESC) = 1
