-- uses: indicator_job
WITH labelled AS (
    SELECT *, lead(close_price) OVER (PARTITION BY entry_id ORDER BY bar_date, line_no) AS target
    FROM indicator_job JOIN training_list USING (file_name)
)
SELECT entry_id, line_no, file_name, bar_date, close_price, target,
       row_number() OVER (ORDER BY entry_id, bar_date, line_no) - 1 AS example_index,
       if(count(*) OVER () - example_index <= ceil(count(*) OVER () / 5), 'test', 'train') AS split
FROM labelled WHERE target IS NOT NULL AND ${has_all_features}
