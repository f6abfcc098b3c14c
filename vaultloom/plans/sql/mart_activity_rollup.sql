SELECT ['group_month', 'group', 'month', 'total'][grouping(group_id, month_start) + 1] AS grain,
       group_id, month_start, count(*) AS event_count,
       count(*) FILTER (event = 'add') AS add_count,
       count(*) FILTER (event = 'leave') AS leave_count,
       count(DISTINCT user_id) AS user_count
FROM (SELECT DISTINCT *, date_trunc('month', datetime)::DATE AS month_start FROM group_log)
GROUP BY CUBE (group_id, month_start)
HAVING event_count > 0
