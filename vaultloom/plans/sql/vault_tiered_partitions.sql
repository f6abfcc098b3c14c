WITH days AS (
    SELECT 'wh_h_users' AS table_name, load_dt::DATE AS d FROM wh_h_users
    UNION ALL SELECT 'wh_h_groups', load_dt::DATE FROM wh_h_groups
    UNION ALL SELECT 'wh_l_user_group_activity', load_dt::DATE FROM wh_l_user_group_activity
    UNION ALL SELECT 'wh_s_auth_history', event_dt::DATE FROM wh_s_auth_history
), tiers AS (
    SELECT *, CASE WHEN d < DATE '2023-01-01' THEN 'year'
                   WHEN d < DATE '2024-05-01' THEN 'month'
                   WHEN d IS NOT NULL THEN 'day' END AS tier
    FROM days
)
SELECT table_name, date_trunc(tier, d)::DATE AS part_date, tier,
       count(*) AS row_count, count(DISTINCT d) AS day_count
FROM tiers
GROUP BY ALL
