-- uses: clean_daily
WITH input AS (SELECT *, ticker AS series, bar_date AS place FROM clean_daily)
SELECT ticker, bar_date, ${feature_columns} FROM (${with_indicators})
