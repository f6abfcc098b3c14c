SELECT *,
       count(*) OVER (PARTITION BY table_name, hash_key) AS ids_on_key,
       count(*) OVER (PARTITION BY table_name, business_id) AS keys_on_id
FROM (
    SELECT 'wh_h_users' AS table_name, hk_user_id AS hash_key, user_id AS business_id
    FROM wh_h_users
    UNION
    SELECT 'wh_h_groups', hk_group_id, group_id FROM wh_h_groups
)
WHERE business_id IS NOT NULL
QUALIFY ids_on_key > 1 OR keys_on_id > 1
