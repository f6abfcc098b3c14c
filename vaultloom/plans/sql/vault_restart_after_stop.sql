WITH events AS (
    SELECT * FROM group_log
    UNION
    SELECT group_id, user_id, user_id_from, event, datetime FROM {accepted_feed}
)
SELECT group_id, user_id, count(*) AS history_rows
FROM events
WHERE user_id IS NOT NULL AND group_id IN (SELECT group_id FROM events WHERE event = 'create')
GROUP BY group_id, user_id
