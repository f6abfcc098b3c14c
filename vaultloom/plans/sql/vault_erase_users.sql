WITH erased AS (SELECT user_id FROM {latest_users} WHERE is_deleted),
     user_keys AS (SELECT hk_user_id FROM wh_h_users SEMI JOIN erased USING (user_id)),
     users AS (SELECT hk_user_id IN (FROM user_keys) AS gone FROM wh_h_users),
     links AS (SELECT *, hk_user_id IN (FROM user_keys) AS gone FROM wh_l_user_group_activity),
     history AS (
         SELECT hk_l_user_group_activity IN (
                    SELECT hk_l_user_group_activity FROM links WHERE links.gone) AS gone,
                user_id_from IN (FROM erased) AS names_erased
         FROM wh_s_auth_history
     )
SELECT 'wh_h_users' AS table_name, count(*) FILTER (gone) AS removed_rows,
       0::BIGINT AS blanked_rows, count(*) FILTER (NOT gone) AS rows_after
FROM users
UNION ALL
SELECT 'wh_l_user_group_activity', count(*) FILTER (gone), 0, count(*) FILTER (NOT gone) FROM links
UNION ALL
SELECT 'wh_s_auth_history', count(*) FILTER (gone), count(*) FILTER (NOT gone AND names_erased),
       count(*) FILTER (NOT gone)
FROM history
