-- uses: object_bars
SELECT * FROM object_bars WHERE starts_with(file_name, 'raw/') AND ends_with(file_name, '.csv')
