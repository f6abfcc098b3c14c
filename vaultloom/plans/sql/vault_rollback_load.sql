WITH stored AS (
    SELECT 'wh_s_auth_history' AS table_name, hk_l_user_group_activity AS hash_key,
           NULL::BIGINT AS user_key, NULL::BIGINT AS group_key, load_dt, load_scr AS load_src
    FROM wh_s_auth_history
    UNION ALL
    SELECT 'wh_l_user_group_activity', hk_l_user_group_activity, hk_user_id, hk_group_id,
           load_dt, load_src
    FROM wh_l_user_group_activity
    UNION ALL SELECT 'wh_h_users', hk_user_id, NULL, NULL, load_dt, load_src FROM wh_h_users
    UNION ALL SELECT 'wh_h_groups', hk_group_id, NULL, NULL, load_dt, load_src FROM wh_h_groups
), marked AS (
    SELECT *, (load_src = 's3' AND date_trunc('month', load_dt) = DATE '2024-03-01') IS TRUE AS faulty
    FROM stored
), keyed AS (
    SELECT *, bool_and(faulty) OVER (PARTITION BY table_name, hash_key) AS all_faulty FROM marked
), links AS (
    SELECT *, all_faulty AND hash_key IN (
                  SELECT hash_key FROM marked WHERE table_name = 'wh_s_auth_history' AND NOT faulty
              ) AS retained
    FROM keyed WHERE table_name = 'wh_l_user_group_activity'
), judged AS (
    FROM links
    UNION ALL
    SELECT *, all_faulty AND CASE table_name
        WHEN 'wh_h_users' THEN hash_key IN (SELECT user_key FROM links WHERE retained OR NOT faulty)
        WHEN 'wh_h_groups' THEN hash_key IN (SELECT group_key FROM links WHERE retained OR NOT faulty)
        ELSE false END
    FROM keyed WHERE table_name <> 'wh_l_user_group_activity'
)
SELECT table_name, hash_key, count(*) FILTER (faulty) AS faulty_rows,
       IF(retained, 'retained', 'removed') AS action,
       count(*) FILTER (retained OR NOT faulty) AS rows_after
FROM judged
GROUP BY table_name, hash_key, retained
HAVING faulty_rows > 0
