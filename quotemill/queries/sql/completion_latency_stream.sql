-- uses: arrival_dispatch_job, decode_notifications
WITH uploads AS (
    SELECT * FROM arrival_dispatch_job JOIN decode_notifications USING (message_id, bucket, object_name)
    WHERE outcome = 'accepted'
)
SELECT u.message_id, u.object_name, u.publish_time, min(c.publish_time) AS completed_at,
       (epoch_us(completed_at) - epoch_us(u.publish_time)) / 1e6 AS latency_seconds, completed_at IS NULL AS overdue
FROM uploads u LEFT JOIN decode_notifications c
    ON 'gs://' || c.bucket || '/' || c.object_name = u.output_uri || '/_SUCCESS'
    AND c.publish_time BETWEEN u.publish_time AND u.publish_time + INTERVAL 1 HOUR
GROUP BY 1, 2, 3
