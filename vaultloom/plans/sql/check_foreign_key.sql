SELECT 'fk_h_users' AS constraint_name, hk_user_id AS missing_key, count(*) AS orphan_rows
FROM wh_l_user_group_activity ANTI JOIN wh_h_users USING (hk_user_id)
GROUP BY hk_user_id
UNION ALL
SELECT 'fk_h_groups', hk_group_id, count(*)
FROM wh_l_user_group_activity ANTI JOIN wh_h_groups USING (hk_group_id)
GROUP BY hk_group_id
UNION ALL
SELECT 'fk_l_user_group_activity', hk_l_user_group_activity, count(*)
FROM wh_s_auth_history ANTI JOIN wh_l_user_group_activity USING (hk_l_user_group_activity)
GROUP BY hk_l_user_group_activity
