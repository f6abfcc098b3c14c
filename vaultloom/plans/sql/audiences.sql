SELECT DISTINCT group_id, user_id FROM group_log WHERE user_id IS NOT NULL
