-- uses: training_values
WITH ranged AS (
    SELECT *, min(x) FILTER (split = 'train') OVER w AS lowest, max(x) FILTER (split = 'train') OVER w AS highest
    FROM training_values WINDOW w AS (PARTITION BY ticker, feature)
)
SELECT feature, avg(x) FILTER (split = 'train') AS train_mean, avg(x) FILTER (split = 'test') AS test_mean,
       stddev_samp(x) FILTER (split = 'train') AS train_stddev, stddev_samp(x) FILTER (split = 'test') AS test_stddev,
       count(lowest) FILTER (split = 'test') AS compared,
       count(*) FILTER (split = 'test' AND x > highest + 1e-9) AS above_range,
       count(*) FILTER (split = 'test' AND x < lowest - 1e-9) AS below_range
FROM ranged GROUP BY feature
