-- uses: csv_scan
WITH named AS (
    SELECT file_name, created_at, file_name[5:-21] AS symbol,
           try_strptime(regexp_extract(file_name, '(?s)^raw/.+_(\d{8}-\d{6})\.csv\z', 1), '%Y%m%d-%H%M%S') AS named_at
    FROM raw_files
)
SELECT file_name, line_no, bar_date, if(named_at IS NULL, s.ticker, symbol) AS ticker,
       coalesce(named_at, created_at) AS snapshot_at,
       named_at IS NOT NULL AND s.ticker IS NOT NULL AND s.ticker != symbol AS mismatch
FROM csv_scan s JOIN named USING (file_name)
