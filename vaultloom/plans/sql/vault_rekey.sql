WITH history AS (
    SELECT hk_l_user_group_activity, count(DISTINCT (user_id_from, event, event_dt)) AS n
    FROM wh_s_auth_history
    GROUP BY ALL
)
SELECT DISTINCT hk_l_user_group_activity AS old_link_key, user_id, group_id,
       md5('32:' || md5(length(user_id::TEXT) || ':' || user_id)
           || '32:' || md5(length(group_id::TEXT) || ':' || group_id)) AS new_link_key,
       coalesce(n, 0) AS history_rows
FROM wh_l_user_group_activity
JOIN wh_h_users USING (hk_user_id)
JOIN wh_h_groups USING (hk_group_id)
LEFT JOIN history USING (hk_l_user_group_activity)
WHERE user_id IS NOT NULL AND group_id IS NOT NULL
