-- uses: scored_examples
SELECT ticker, count(*) AS examples, avg(abs(error)) AS mae, avg(abs(target - close_price)) AS naive_mae,
       mae / nullif(naive_mae, 0) AS mae_ratio, count(*) FILTER (target != close_price) AS moves,
       count(*) FILTER (least(target, predicted) > close_price OR greatest(target, predicted) < close_price) AS hits,
       hits / nullif(moves, 0) AS hit_rate
FROM scored_examples WHERE split = 'test' GROUP BY ticker
