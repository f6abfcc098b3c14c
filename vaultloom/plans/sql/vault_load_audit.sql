WITH daily AS (
    SELECT table_name, load_src, load_dt::DATE AS load_date, count(*) AS row_count
    FROM (
        SELECT 'wh_h_users' AS table_name, load_src, load_dt FROM wh_h_users
        UNION ALL SELECT 'wh_h_groups', load_src, load_dt FROM wh_h_groups
        UNION ALL SELECT 'wh_l_user_group_activity', load_src, load_dt FROM wh_l_user_group_activity
        UNION ALL SELECT 'wh_s_auth_history', load_scr, load_dt FROM wh_s_auth_history
    )
    GROUP BY ALL
)
SELECT *, (sum(row_count) OVER w)::BIGINT AS running_rows,
       (load_date - lag(load_date) OVER w - 1)::INT AS idle_days
FROM daily
WINDOW w AS (PARTITION BY table_name, load_src ORDER BY load_date NULLS LAST)
