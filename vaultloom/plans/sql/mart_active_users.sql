WITH activity AS (
    SELECT *
    FROM (SELECT user_id, datetime::DATE AS d FROM group_log
          UNION SELECT sender_id, sent_at::DATE FROM dialogs)
    WHERE user_id IS NOT NULL AND d IS NOT NULL
)
SELECT activity_date,
       count(DISTINCT user_id) FILTER (d = activity_date) AS users_1d,
       count(DISTINCT user_id) FILTER (d > activity_date - 7) AS users_7d,
       count(DISTINCT user_id) AS users_30d
FROM (SELECT DISTINCT d AS activity_date FROM activity)
JOIN activity ON d BETWEEN activity_date - 29 AND activity_date
GROUP BY activity_date
