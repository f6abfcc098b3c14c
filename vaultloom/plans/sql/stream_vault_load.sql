WITH group_log AS {stage_group_log}
SELECT DISTINCT group_id, user_id, user_id_from, event, datetime AS event_dt,
       CASE
           WHEN user_id IS NULL THEN 'null_key'
           WHEN group_id NOT IN (SELECT group_id FROM {created_groups}) THEN 'missing_hub'
           ELSE 'loaded'
       END AS status
FROM group_log
