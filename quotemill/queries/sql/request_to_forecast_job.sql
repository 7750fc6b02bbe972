-- uses: ingest_job, requested_bars, newest_model
WITH last_rows AS (
    WITH input AS (
        SELECT *, request_id AS series, bar_date AS place
        FROM requested_bars WHERE NOT regexp_matches(file_name, '_output|temp')
    )
    SELECT *, count(*) OVER w AS scored FROM (${with_indicators}) WHERE ${has_all_features}
    WINDOW w AS (PARTITION BY request_id) QUALIFY bar_date = max(bar_date) OVER w
), input AS (
    SELECT *, request_id AS row_id, (FROM newest_model) AS model_id FROM last_rows
)
SELECT request_id, ticker, r.file_name,
       CASE WHEN r.file_name IS NULL THEN 'not_found'
            WHEN regexp_matches(r.file_name, '_output|temp') THEN 'skipped'
            WHEN scored IS NULL THEN 'empty' ELSE 'scored' END AS status,
       coalesce(scored, 0) AS scored_rows, bar_date AS last_date, close_price AS last_close,
       predicted_next_day_price AS forecast, 'processed/' || p.file_name[5:-5] || '_output' AS output_folder
FROM ingest_job r LEFT JOIN (${with_prediction}) p USING (request_id)
