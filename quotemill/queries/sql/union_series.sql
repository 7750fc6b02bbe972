-- uses: csv_scan
SELECT entry_id, line_no, row_number() OVER (ORDER BY entry_id, line_no) - 1 AS row_index, s.* EXCLUDE (line_no)
FROM csv_scan s JOIN training_list USING (file_name)
