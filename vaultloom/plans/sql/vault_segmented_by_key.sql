SELECT hk_user_id, user_id,
       count(DISTINCT hk_group_id) AS group_count, min(l.load_dt) AS first_linked_dt
FROM (SELECT DISTINCT hk_user_id, user_id FROM wh_h_users)
LEFT JOIN wh_l_user_group_activity l USING (hk_user_id)
GROUP BY hk_user_id, user_id
