-- Each outcome as a bin and as a distribution.
-- uses: distinct_outcomes
SELECT
    play_id,
    yards,
    if(yards BETWEEN -99 AND 99, yards + 99, NULL) AS bin_index,
    if(yards BETWEEN -99 AND 99, [(n = yards)::DOUBLE FOR n IN range(-99, 100)], NULL) AS target
FROM distinct_outcomes
