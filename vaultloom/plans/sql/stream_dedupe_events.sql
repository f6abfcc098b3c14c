SELECT group_id, user_id, user_id_from, event, datetime, min(landed_at) AS first_landed_at
FROM group_log_feed
WHERE datetime BETWEEN landed_at - INTERVAL 168 HOUR AND landed_at
GROUP BY ALL
