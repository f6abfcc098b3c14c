SELECT window_start, kind, count(*) AS event_count
FROM (
    SELECT time_bucket(INTERVAL 15 MINUTE, datetime) - to_minutes(unnest([0, 15, 30, 45]))
               AS window_start,
           IF(event IN ('create', 'add', 'leave'), event, 'other') AS kind
    FROM group_log_feed
    WHERE group_id IS NOT NULL AND datetime BETWEEN landed_at - INTERVAL 24 HOUR AND landed_at
)
GROUP BY ALL
