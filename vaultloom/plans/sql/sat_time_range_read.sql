SELECT hk_l_user_group_activity, user_id_from, event, event_dt,
       date_trunc(CASE WHEN event_dt < '2023-01-01' THEN 'year'
                       WHEN event_dt < '2024-05-01' THEN 'month'
                       ELSE 'day' END, event_dt)::DATE AS part_date
FROM wh_s_auth_history
WHERE (event_dt >= '2022-12-20' AND event_dt < '2023-01-10')
   OR (event_dt >= '2024-04-20' AND event_dt < '2024-05-10 12:00:00')
