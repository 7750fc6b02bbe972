-- uses: clean_daily
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY bar_date) AS n FROM clean_daily
), pairs AS (
    SELECT ticker, bar_date AS last_date, lead(bar_date) OVER w AS next_date, lead(n) OVER w - n - 1 AS blank_bars
    FROM numbered WHERE close_price IS NOT NULL WINDOW w AS (PARTITION BY ticker ORDER BY bar_date)
)
SELECT ticker, last_date, next_date,
       len(list_filter(range(last_date + 1, next_date, INTERVAL 1 DAY), lambda d: isodow(d) <= 5))::INTEGER
           AS missing_weekdays,
       blank_bars
FROM pairs WHERE missing_weekdays >= 3
