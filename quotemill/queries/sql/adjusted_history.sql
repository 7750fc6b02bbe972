-- uses: clean_snapshots, consolidated_history
WITH numbered AS (
    SELECT *, dense_rank() OVER (PARTITION BY ticker ORDER BY snapshot_at) AS n FROM clean_snapshots
), ratios AS (
    SELECT ticker, this.snapshot_at,
           median(later.close_price / this.close_price)
               FILTER (finished AND this.close_price > 0 AND later.close_price > 0) AS price_ratio,
           median(later.volume / this.volume) FILTER (finished AND this.volume > 0 AND later.volume > 0) AS volume_ratio
    FROM (SELECT *, bar_date < snapshot_at::DATE AS finished FROM numbered) this
    LEFT JOIN (SELECT ticker, n - 1 AS n, bar_date, close_price, volume FROM numbered) later USING (ticker, n, bar_date)
    GROUP BY ALL
), factors AS (
    SELECT ticker, snapshot_at, product(coalesce(price_ratio, 1)) OVER w AS price_factor,
           product(coalesce(volume_ratio, 1)) OVER w AS volume_factor
    FROM ratios WINDOW w AS (PARTITION BY ticker ORDER BY snapshot_at DESC)
)
SELECT ticker, bar_date, snapshot_at, price_factor, volume_factor,
       open_price * price_factor AS open_price, high_price * price_factor AS high_price,
       low_price * price_factor AS low_price, close_price * price_factor AS close_price, volume * volume_factor AS volume
FROM consolidated_history JOIN factors USING (ticker, snapshot_at)
