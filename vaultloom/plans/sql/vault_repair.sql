WITH users AS (FROM wh_h_users WHERE user_id IS NOT NULL),
     groups AS (FROM wh_h_groups WHERE group_id IS NOT NULL),
     links AS (
         FROM wh_l_user_group_activity
         SEMI JOIN users USING (hk_user_id) SEMI JOIN groups USING (hk_group_id)
     ),
     history AS (FROM wh_s_auth_history SEMI JOIN links USING (hk_l_user_group_activity)),
     kept(table_name, valid_rows, rows_after) AS (
         SELECT 'wh_h_users', count(*), count(DISTINCT hk_user_id) FROM users
         UNION ALL
         SELECT 'wh_h_groups', count(*), count(DISTINCT hk_group_id) FROM groups
         UNION ALL
         SELECT 'wh_l_user_group_activity', count(*), count(DISTINCT hk_l_user_group_activity)
         FROM links
         UNION ALL
         SELECT 'wh_s_auth_history', count(*),
                count(DISTINCT (hk_l_user_group_activity, user_id_from, event, event_dt))
         FROM history
     )
SELECT table_name, row_count AS rows_before, row_count - valid_rows AS invalid_rows,
       valid_rows - rows_after AS duplicate_rows, rows_after
FROM kept JOIN {vault_row_counts} USING (table_name)
