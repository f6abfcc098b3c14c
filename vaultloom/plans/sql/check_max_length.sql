WITH rules(table_name, column_name, max_allowed, lengths) AS (
    SELECT 'group_log', 'event', 50, list(length(event)) FROM group_log
    UNION ALL SELECT 'group_log_feed', 'event', 50, list(length(event)) FROM group_log_feed
    UNION ALL SELECT 'wh_s_auth_history', 'event', 100, list(length(event)) FROM wh_s_auth_history
    UNION ALL SELECT 'wh_s_auth_history', 'load_scr', 20, list(length(load_scr))
              FROM wh_s_auth_history
    UNION ALL SELECT 'wh_h_users', 'load_src', 20, list(length(load_src)) FROM wh_h_users
    UNION ALL SELECT 'wh_h_groups', 'load_src', 20, list(length(load_src)) FROM wh_h_groups
    UNION ALL SELECT 'wh_l_user_group_activity', 'load_src', 20, list(length(load_src))
              FROM wh_l_user_group_activity
)
SELECT table_name, column_name, max_allowed,
       coalesce(len([n FOR n IN lengths IF n > max_allowed]), 0) AS violations,
       list_max(lengths)::INT AS longest
FROM rules
