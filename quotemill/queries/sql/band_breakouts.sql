-- uses: indicator_table
WITH edges AS (
    SELECT ticker, bar_date, close_price, unnest(['bollinger', 'keltner']) AS band,
           unnest([bb_upper, kc_upper]) AS top, unnest([bb_lower, kc_lower]) AS bottom
    FROM indicator_table
), sides AS (
    SELECT *, CASE WHEN close_price > top + 1e-9 THEN 'above' WHEN close_price < bottom - 1e-9 THEN 'below' END AS side
    FROM edges
)
SELECT ticker, band, bar_date, side, close_price, if(side = 'above', top, bottom) AS edge
FROM sides
QUALIFY side != coalesce(lag(side) OVER (PARTITION BY ticker, band ORDER BY bar_date), 'none')
