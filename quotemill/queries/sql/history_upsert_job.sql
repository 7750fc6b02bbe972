-- uses: history_upsert_stream, csv_scan, tag_ticker
WITH incoming AS (
    SELECT t.ticker, bar_date, snapshot_at, struct_pack(open_price, high_price, low_price, close_price, volume) AS bar
    FROM csv_scan JOIN tag_ticker t USING (file_name, line_no, bar_date) WHERE t.ticker IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY t.ticker, bar_date ORDER BY (snapshot_at, file_name, line_no) DESC) = 1
), known AS (
    SELECT *, struct_pack(open_price, high_price, low_price, close_price, volume) AS bar FROM history_upsert_stream
)
SELECT ticker, bar_date, greatest(k.snapshot_at, i.snapshot_at) AS snapshot_at,
       unnest(if(k.snapshot_at IS NULL OR i.snapshot_at > k.snapshot_at, i.bar, k.bar)),
       CASE WHEN k.snapshot_at IS NULL THEN 'inserted'
            WHEN i.snapshot_at > k.snapshot_at THEN if(i.bar IS DISTINCT FROM k.bar, 'updated', 'confirmed')
            ELSE 'kept' END AS outcome
FROM known k FULL JOIN incoming i USING (ticker, bar_date)
