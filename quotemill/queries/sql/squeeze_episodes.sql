-- uses: indicator_table
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY bar_date DESC) AS age FROM indicator_table
), squeezed AS (
    SELECT *, age - row_number() OVER (PARTITION BY ticker ORDER BY bar_date DESC) AS run
    FROM numbered WHERE kc_upper - bb_upper > 1e-9 AND bb_lower - kc_lower > 1e-9
)
SELECT ticker, min(bar_date) AS start_date, max(bar_date) AS end_date, count(*) AS bars,
       min(bb_width) AS min_width, min(age) = 1 AS ongoing
FROM squeezed GROUP BY ticker, run
