SELECT group_log.*, hk_user_id, hk_group_id
FROM group_log
LEFT JOIN (SELECT DISTINCT user_id, hk_user_id FROM wh_h_users) USING (user_id)
LEFT JOIN (SELECT DISTINCT group_id, hk_group_id FROM wh_h_groups) USING (group_id)
