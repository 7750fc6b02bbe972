-- uses: decode_notifications
WITH named AS (
    SELECT object_name, count(*) AS n, min(publish_time) AS first_at, max(publish_time) AS last_at
    FROM decode_notifications WHERE bucket = 'lake' GROUP BY 1
)
SELECT file_name,
       CASE WHEN regexp_matches(file_name, '_output|temp') THEN 'ignored' WHEN c.n > 0 THEN 'completed'
            WHEN a.n > 0 THEN 'unfinished' ELSE 'unannounced' END AS status,
       coalesce(a.n, 0) AS announcements, coalesce(c.n, 0) AS completions,
       a.first_at AS first_announced_at, c.last_at AS last_completed_at
FROM raw_files
LEFT JOIN named a ON a.object_name = file_name
LEFT JOIN named c ON c.object_name
    = 'processed/' || regexp_replace(regexp_replace(file_name, '^raw/', ''), '\.csv\z', '') || '_output/_SUCCESS'
