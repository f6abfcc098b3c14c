-- Every way from a satellite row of the inherited vault through its link to both business ids.
SELECT g.group_id, u.user_id, s.user_id_from, s.event, s.event_dt,
       s.load_dt AS satellite_dt, l.load_dt AS link_dt, u.load_dt AS user_dt, g.load_dt AS group_dt
FROM wh_s_auth_history s
JOIN wh_l_user_group_activity l USING (hk_l_user_group_activity)
JOIN wh_h_users u USING (hk_user_id)
JOIN wh_h_groups g USING (hk_group_id)
WHERE u.user_id IS NOT NULL AND g.group_id IS NOT NULL
