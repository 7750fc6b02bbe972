-- uses: training_values
SELECT a.feature AS first_name, b.feature AS second_name, count(*) AS examples,
       if(min(a.x) = max(a.x) OR min(b.x) = max(b.x), NULL, corr(a.x, b.x)) AS correlation
FROM training_values a JOIN training_values b USING (ticker, bar_date, split)
WHERE split = 'train' AND a.feature < b.feature GROUP BY 1, 2
