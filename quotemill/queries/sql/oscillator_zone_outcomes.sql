-- uses: training_set
SELECT oscillator, least(greatest(floor(round(level, 6) / 10), 0), 9)::INTEGER AS zone_no, count(*) AS examples,
       count(*) FILTER (target > close_price) AS rises, count(*) FILTER (target < close_price) AS falls,
       avg(target / close_price - 1) AS mean_return, stddev_samp(target / close_price - 1) AS stddev_return
FROM (SELECT *, unnest(['rsi', 'stoch_k']) AS oscillator, unnest([rsi, stoch_k]) AS level FROM training_set)
WHERE close_price > 0 GROUP BY 1, 2
