SELECT 'group_log' AS table_name, count(*) AS row_count FROM group_log
UNION ALL SELECT 'wh_h_users', count(*) FROM wh_h_users
UNION ALL SELECT 'wh_h_groups', count(*) FROM wh_h_groups
UNION ALL SELECT 'wh_l_user_group_activity', count(*) FROM wh_l_user_group_activity
UNION ALL SELECT 'wh_s_auth_history', count(*) FROM wh_s_auth_history
