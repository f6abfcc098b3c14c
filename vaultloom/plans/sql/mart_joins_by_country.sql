WITH adds AS (
    SELECT DISTINCT group_id, user_id, datetime FROM {membership_events} WHERE event = 'add'
), versions AS (
    FROM user_profiles QUALIFY line_id = max(line_id) OVER (PARTITION BY user_id, exported_at)
)
SELECT date_trunc('month', datetime)::DATE AS month_start, country, count(*) AS joins,
       count(DISTINCT adds.user_id) AS user_count, count(*) - count(line_id) AS unprofiled_joins
FROM adds ASOF LEFT JOIN versions ON adds.user_id = versions.user_id AND datetime >= exported_at
GROUP BY ALL
