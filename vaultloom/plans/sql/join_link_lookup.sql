SELECT DISTINCT group_id, user_id, hk_user_id, hk_group_id, hk_l_user_group_activity
FROM {join_hub_lookup}
LEFT JOIN wh_l_user_group_activity USING (hk_user_id, hk_group_id)
