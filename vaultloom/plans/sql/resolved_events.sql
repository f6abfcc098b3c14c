SELECT DISTINCT group_id, user_id, user_id_from, event, datetime AS event_dt
FROM group_log
WHERE user_id IS NOT NULL AND group_id IN (SELECT group_id FROM {created_groups})
