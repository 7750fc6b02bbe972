-- uses: scored_examples
SELECT split, count(*) AS examples,
       if(count(DISTINCT target) = 1, bool_and(error = 0)::DOUBLE,
          1 - sum(error ** 2) / sum((target - mean_target) ** 2)) AS r2,
       avg(abs(error)) AS mae, sqrt(avg(error ** 2)) AS rmse, avg(abs(target - close_price)) AS naive_mae
FROM (SELECT *, avg(target) OVER (PARTITION BY split) AS mean_target FROM scored_examples) GROUP BY split
