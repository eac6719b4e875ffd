-- Each fold's score under the yards histogram of the other folds.
WITH plays AS (
    SELECT min(yards) AS gained, (ntile(10) OVER (ORDER BY play_id) - 1)::INTEGER AS fold
    FROM tracking
    GROUP BY play_id
    HAVING gained BETWEEN -99 AND 99
), steps AS (
    SELECT fold, n, (gained <= n)::INTEGER AS step FROM (SELECT *, unnest(range(-99, 100)) AS n FROM plays)
), errors AS (
    SELECT fold, step - (sum(step) OVER everyone - sum(step) OVER own)
        / nullif(count(*) OVER everyone - count(*) OVER own, 0) AS error
    FROM steps
    WINDOW everyone AS (PARTITION BY n), own AS (PARTITION BY n, fold)
)
SELECT fold, count(*) // 199 AS plays, avg(error * error) AS crps, avg(crps) OVER () AS mean_crps
FROM errors
GROUP BY fold
