-- uses: scored_examples
WITH compounded AS (
    SELECT ticker, bar_date, predicted - close_price > 1e-9 AS held,
           product(if(held, target / close_price, 1)) OVER w AS equity, product(target / close_price) OVER w AS hold_equity
    FROM scored_examples WHERE split = 'test' AND close_price > 0 AND target > 0
    WINDOW w AS (PARTITION BY ticker ORDER BY bar_date)
)
SELECT *, 1 - equity / greatest(1, max(equity) OVER (PARTITION BY ticker ORDER BY bar_date)) AS drawdown FROM compounded
