-- uses: clean_snapshots
WITH input AS (SELECT *, (ticker, snapshot_at) AS series, bar_date AS place FROM clean_snapshots)
SELECT * FROM (${with_indicators})
