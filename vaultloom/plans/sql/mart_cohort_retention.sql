WITH months AS (
    SELECT DISTINCT user_id, date_trunc('month', datetime)::DATE AS m
    FROM group_log
    WHERE user_id IS NOT NULL AND datetime IS NOT NULL
), cohorts AS (
    SELECT user_id, min(m) AS cohort_month, count(*) OVER (PARTITION BY min(m)) AS cohort_users
    FROM months
    GROUP BY user_id
)
SELECT cohort_month, date_diff('month', cohort_month, m)::INT AS months_since,
       count(*) AS active_users, cohort_users, count(*) / cohort_users AS retention
FROM months JOIN cohorts USING (user_id)
GROUP BY cohort_month, months_since, cohort_users
