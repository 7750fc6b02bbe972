-- uses: decode_notifications
SELECT message_id,
       CASE WHEN NOT is_valid THEN 'invalid' WHEN regexp_matches(object_name, '_output|temp') THEN 'skipped'
            ELSE 'accepted' END AS outcome,
       bucket, object_name,
       if(outcome = 'accepted', 'gs://' || bucket || '/' || object_name, NULL) AS input_uri,
       if(outcome = 'accepted', 'gs://' || bucket || '/processed/'
          || regexp_replace(regexp_replace(object_name, '^raw/', ''), '\.csv\z', '') || '_output', NULL) AS output_uri
FROM decode_notifications
