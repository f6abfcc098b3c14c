SELECT message_id, m.group_id, sender_id, sent_at,
       CASE
           WHEN min(joined_at) IS NULL THEN 'never_member'
           WHEN sent_at < min(joined_at) THEN 'before_join'
           ELSE 'after_leave'
       END AS reason,
       max(left_at) FILTER (left_at <= sent_at) AS last_left_at
FROM (SELECT DISTINCT message_id, group_id, sender_id, sent_at FROM dialogs) m
LEFT JOIN {sat_membership_effectivity} s ON m.group_id = s.group_id AND sender_id = user_id
WHERE message_id IS NOT NULL AND m.group_id IS NOT NULL
  AND sender_id IS NOT NULL AND sent_at IS NOT NULL
GROUP BY message_id, m.group_id, sender_id, sent_at
HAVING count(*) FILTER (joined_at <= sent_at AND (left_at IS NULL OR sent_at < left_at)) = 0
