SELECT *, IF(user_id IS NULL, 'null_key', 'missing_hub') AS reason, count(*) AS copies
FROM group_log
WHERE user_id IS NULL OR group_id NOT IN (SELECT group_id FROM {created_groups})
GROUP BY ALL
