WITH checked AS (
    SELECT *, (sender_id IN (SELECT user_id FROM {audiences})) IS TRUE AS sender_known,
           (group_id IN (SELECT group_id FROM {created_groups})) IS TRUE AS group_known
    FROM dialogs
    WHERE message_id IS NOT NULL
)
SELECT message_id,
       count(DISTINCT sender_id) FILTER (sender_known) AS sender_links,
       count(DISTINCT group_id) FILTER (group_known) AS group_links,
       count(DISTINCT (sent_at, recipient_id, message)) AS satellite_rows,
       bool_or(NOT sender_known OR (group_id IS NOT NULL AND NOT group_known)) AS unresolved
FROM checked
GROUP BY message_id
