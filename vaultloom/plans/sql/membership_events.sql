SELECT *
FROM group_log
WHERE user_id IS NOT NULL AND datetime IS NOT NULL AND event IN ('create', 'add', 'leave')
