WITH added AS (
    SELECT DISTINCT group_id, user_id FROM group_log WHERE event = 'add'
), writers AS (
    SELECT DISTINCT group_id, sender_id AS user_id, true AS wrote FROM dialogs
)
SELECT group_id, registration_dt, count(added.user_id) AS added_users,
       count(wrote) AS writing_users, writing_users / nullif(added_users, 0) AS conversion
FROM {created_groups}
LEFT JOIN added USING (group_id)
LEFT JOIN writers USING (group_id, user_id)
GROUP BY group_id, registration_dt
