WITH timely AS (
    SELECT user_id, group_id, datetime,
           (datetime - INTERVAL 30 MINUTE
               > lag(datetime) OVER (PARTITION BY user_id ORDER BY datetime)) IS TRUE AS after_gap
    FROM group_log_feed
    WHERE user_id IS NOT NULL AND datetime BETWEEN landed_at - INTERVAL 24 HOUR AND landed_at
), numbered AS (
    SELECT *, sum(after_gap::INT) OVER (PARTITION BY user_id ORDER BY datetime) AS session_no
    FROM timely
)
SELECT user_id, min(datetime) AS session_start, max(datetime) AS session_end,
       count(*) AS row_count, count(DISTINCT group_id) AS group_count
FROM numbered
GROUP BY user_id, session_no
