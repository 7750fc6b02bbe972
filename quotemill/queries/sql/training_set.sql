-- uses: indicator_table
WITH labelled AS (
    SELECT *, lead(bar_date) OVER w AS target_date, lead(close_price) OVER w AS target
    FROM indicator_table WINDOW w AS (PARTITION BY ticker ORDER BY bar_date)
)
SELECT *, if(row_number() OVER (w ORDER BY bar_date DESC) <= ceil(count(*) OVER w / 5), 'test', 'train') AS split
FROM labelled WHERE target IS NOT NULL AND ${has_all_features} WINDOW w AS (PARTITION BY ticker)
