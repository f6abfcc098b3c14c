-- Without the hash keys, whose values SQL cannot state.
SELECT DISTINCT user_id, TIMESTAMP '2024-07-01' AS load_dt, 's3' AS load_src
FROM group_log
WHERE user_id IS NOT NULL
