-- Without the hash keys, whose values SQL cannot state.
SELECT *, TIMESTAMP '2024-07-01' AS load_dt, 's3' AS load_src
FROM (
    SELECT DISTINCT 'h_users' AS table_name, user_id AS business_id,
           NULL::TIMESTAMP AS registration_dt
    FROM group_log ANTI JOIN wh_h_users USING (user_id)
    WHERE user_id IS NOT NULL
    UNION ALL
    SELECT 'h_groups', group_id, registration_dt
    FROM {created_groups} ANTI JOIN wh_h_groups USING (group_id)
)
