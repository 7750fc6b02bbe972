WITH lines AS (
    SELECT file_name, unnest(range(1, len(parts) + 1)) AS line_no, unnest(parts) AS line
    FROM (
        SELECT file_name, regexp_split_to_array(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n') AS parts
        FROM raw_files
    )
), cut AS (
    SELECT *, if((length(line) - length(replace(line, '"', ''))) % 2 = 1, NULL, list_transform(
        regexp_extract_all(line || ',', '((?:[^,"]|"[^"]*")*),', 1),
        lambda f: if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f))) AS fields
    FROM lines
)
SELECT cut.*, coalesce(head.fields, []) AS header,
       coalesce(len(cut.fields) = len(header), false) AS well_shaped,
       left(cut.fields[list_position(header, 'Date')], 10) AS day,
       if(well_shaped AND regexp_full_match(day, '\d{4}-\d\d-\d\d') AND day > '0001', try_cast(day AS DATE), NULL)
           AS bar_date
FROM cut JOIN cut head ON head.file_name = cut.file_name AND head.line_no = 1
WHERE cut.line != '' OR cut.line_no = 1
