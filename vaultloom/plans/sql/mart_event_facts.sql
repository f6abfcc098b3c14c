WITH users AS (
    FROM user_profiles QUALIFY line_id = max(line_id) OVER (PARTITION BY user_id, exported_at)
), groups AS (
    FROM group_profiles QUALIFY line_id = max(line_id) OVER (PARTITION BY group_id, exported_at)
), events AS (
    SELECT *, coalesce(event_dt, '-infinity'::TIMESTAMP) AS moment FROM {stored_events}
)
SELECT e.* EXCLUDE (moment), u.country, u.age, g.admin_id, g.is_private
FROM events e
ASOF LEFT JOIN users u ON e.user_id = u.user_id AND e.moment >= u.exported_at
ASOF LEFT JOIN groups g ON e.group_id = g.group_id AND e.moment >= g.exported_at
