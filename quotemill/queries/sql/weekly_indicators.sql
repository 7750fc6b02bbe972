-- uses: clean_daily
WITH input AS (
    SELECT ticker AS series, date_trunc('week', bar_date)::DATE AS place, count(*) AS bars,
           first(open_price ORDER BY bar_date) FILTER (open_price IS NOT NULL) AS open_price,
           max(high_price) AS high_price, min(low_price) AS low_price,
           last(close_price ORDER BY bar_date) FILTER (close_price IS NOT NULL) AS close_price,
           sum(volume)::BIGINT AS volume
    FROM clean_daily GROUP BY 1, 2
)
SELECT series AS ticker, place AS week_start, bars, ${feature_columns} FROM (${with_indicators})
