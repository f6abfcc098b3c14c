SELECT DISTINCT l.group_id, user_id, datetime AS joined_at, message_id, sent_at
FROM group_log l
JOIN dialogs d ON l.group_id = d.group_id AND user_id = sender_id
WHERE event = 'add' AND message_id IS NOT NULL
  AND sent_at BETWEEN datetime AND datetime + INTERVAL 1 HOUR
