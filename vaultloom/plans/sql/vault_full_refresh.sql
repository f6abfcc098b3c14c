SELECT table_name, group_id, user_id, user_id_from, event, event_dt,
       TIMESTAMP '2024-07-01' AS load_dt, 's3' AS load_src
FROM (
    SELECT DISTINCT 'h_users' AS table_name, user_id FROM group_log WHERE user_id IS NOT NULL
    UNION ALL BY NAME
    SELECT 'h_groups' AS table_name, group_id, registration_dt AS event_dt FROM {created_groups}
    UNION ALL BY NAME
    SELECT DISTINCT 'l_user_group_activity' AS table_name, group_id, user_id FROM {resolved_events}
    UNION ALL BY NAME
    SELECT 's_auth_history' AS table_name, * FROM {resolved_events}
)
