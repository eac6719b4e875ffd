-- The observed yards per down and number of defenders in the box.
SELECT
    down,
    defenders_in_box,
    yards,
    count(*) AS plays,
    plays / sum(plays) OVER (PARTITION BY down, defenders_in_box) AS chance,
    sum(plays) OVER (PARTITION BY down, defenders_in_box ORDER BY yards)
        / sum(plays) OVER (PARTITION BY down, defenders_in_box) AS cumulative
FROM (
    SELECT min(down) AS down, min(defenders_in_box) AS defenders_in_box, min(yards) AS yards
    FROM tracking
    GROUP BY play_id
)
WHERE yards BETWEEN -99 AND 99
GROUP BY down, defenders_in_box, yards
