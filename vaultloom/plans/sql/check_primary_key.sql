SELECT *
FROM (
    SELECT 'wh_h_users' AS table_name, hk_user_id AS hash_key,
           count(*) AS row_count, count(DISTINCT t) AS distinct_rows
    FROM wh_h_users t GROUP BY hk_user_id
    UNION ALL
    SELECT 'wh_h_groups', hk_group_id, count(*), count(DISTINCT t)
    FROM wh_h_groups t GROUP BY hk_group_id
    UNION ALL
    SELECT 'wh_l_user_group_activity', hk_l_user_group_activity, count(*), count(DISTINCT t)
    FROM wh_l_user_group_activity t GROUP BY hk_l_user_group_activity
)
WHERE row_count > 1
