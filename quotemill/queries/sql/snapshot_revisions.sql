-- uses: clean_snapshots
WITH numbered AS (
    SELECT ticker, snapshot_at, bar_date, (open_price, high_price, low_price, close_price, volume) AS bar,
           dense_rank() OVER (PARTITION BY ticker ORDER BY snapshot_at) AS n
    FROM clean_snapshots
), paired AS (
    SELECT ticker, n, bar_date, this.snapshot_at AS this_at, earlier.snapshot_at AS earlier_at,
           CASE WHEN earlier_at IS NULL THEN 'added' WHEN this_at IS NULL THEN 'removed'
                WHEN this.bar IS DISTINCT FROM earlier.bar THEN 'changed' ELSE 'unchanged' END AS fate
    FROM numbered this FULL JOIN (SELECT * REPLACE (n + 1 AS n) FROM numbered) earlier USING (ticker, n, bar_date)
)
SELECT ticker, max(this_at) AS snapshot_at, max(earlier_at) AS previous_at,
       count(*) FILTER (fate = 'added') AS added, count(*) FILTER (fate = 'removed') AS removed,
       count(*) FILTER (fate = 'changed') AS changed, count(*) FILTER (fate = 'unchanged') AS unchanged,
       min(bar_date) FILTER (fate = 'changed') AS first_changed_date, bool_and(fate = 'unchanged') AS redundant
FROM paired GROUP BY ticker, n HAVING max(this_at) IS NOT NULL
