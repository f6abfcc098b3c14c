-- The log is the load before every batch.
WITH loads AS (
    SELECT *, -10000000000 AS batch FROM group_log
    UNION ALL
    SELECT group_id, user_id, user_id_from, event, datetime, batch_no FROM {accepted_feed}
), created AS (
    SELECT group_id, batch, min(datetime) AS event_dt
    FROM loads
    WHERE event = 'create'
    GROUP BY group_id, batch
    QUALIFY batch = min(batch) OVER (PARTITION BY group_id)
), history AS (
    SELECT group_id, user_id, user_id_from, event, datetime AS event_dt,
           min(greatest(loads.batch, created.batch)) AS batch
    FROM loads JOIN created USING (group_id)
    WHERE user_id IS NOT NULL
    GROUP BY group_id, user_id, user_id_from, event, datetime
)
SELECT table_name, group_id, user_id, user_id_from, event, event_dt, batch::INT AS batch_no
FROM (
    SELECT 'h_users' AS table_name, user_id, min(batch) AS batch
    FROM loads WHERE user_id IS NOT NULL GROUP BY user_id
    UNION ALL BY NAME
    SELECT 'h_groups' AS table_name, * FROM created
    UNION ALL BY NAME
    SELECT 'l_user_group_activity' AS table_name, group_id, user_id, min(batch) AS batch
    FROM history GROUP BY group_id, user_id
    UNION ALL BY NAME
    SELECT 's_auth_history' AS table_name, * FROM history
)
WHERE batch > -10000000000
