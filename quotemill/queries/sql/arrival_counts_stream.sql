-- uses: arrival_dispatch_job
SELECT date_trunc('hour', publish_time) AS hour_start, outcome, count(*) AS deliveries,
       count(DISTINCT message_id) AS messages,
       count(DISTINCT (bucket, object_name)) FILTER (outcome != 'invalid') AS objects
FROM notifications JOIN arrival_dispatch_job USING (message_id) GROUP BY 1, 2
