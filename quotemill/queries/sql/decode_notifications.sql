WITH encoded AS (
    SELECT DISTINCT message_id, publish_time, regexp_replace(message.data, '[\r\n]', '', 'g') AS data
    FROM notifications
), payloads AS (
    SELECT message_id, try(decode(from_base64(data))) AS payload FROM encoded
    WHERE regexp_full_match(data, '([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?')
), members AS (
    SELECT message_id, key, if(type = 'VARCHAR', value ->> '$$', NULL) AS text
    FROM payloads, json_each(if(json_valid(payload), payload, '{}'))
    QUALIFY id = max(id) OVER (PARTITION BY message_id, key)
), named AS (
    SELECT message_id, max(text) FILTER (key = 'bucket') AS bucket, max(text) FILTER (key = 'name') AS object_name
    FROM members GROUP BY message_id HAVING bucket IS NOT NULL AND object_name IS NOT NULL
)
SELECT message_id, publish_time, bucket IS NOT NULL AS is_valid, bucket, object_name
FROM encoded LEFT JOIN named USING (message_id)
