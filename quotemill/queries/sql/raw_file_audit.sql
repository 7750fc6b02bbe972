-- uses: raw_lines
SELECT file_name, count(*) - 1 AS data_lines, count(bar_date) AS accepted,
       count(*) FILTER (line_no > 1 AND NOT well_shaped) AS bad_shape,
       count(*) FILTER (line_no > 1 AND well_shaped AND bar_date IS NULL) AS bad_date,
       count(bar_date) - count(DISTINCT bar_date) AS repeated_dates,
       min(bar_date) AS first_date, max(bar_date) AS last_date,
       coalesce(array_to_string(list_filter(['Date', 'Open', 'High', 'Low', 'Close', 'Volume', 'Ticker'],
                                            lambda c: NOT list_contains(header, c)), ','), '') AS missing_columns
FROM raw_lines WHERE starts_with(file_name, 'raw/') AND ends_with(file_name, '.csv') GROUP BY file_name, header
