SELECT group_id, min(datetime) AS registration_dt
FROM group_log
WHERE event = 'create'
GROUP BY group_id
