SELECT *,
       CASE WHEN event_dt < max(event_dt) FILTER (event_dt < TIMESTAMP '2023-07-01') OVER link
            THEN TIMESTAMP '2023-07-01'
            WHEN event_dt < max(event_dt) FILTER (event_dt < TIMESTAMP '2024-01-01') OVER link
            THEN TIMESTAMP '2024-01-01'
       END AS archive_cutoff
FROM wh_s_auth_history
WINDOW link AS (PARTITION BY hk_l_user_group_activity)
