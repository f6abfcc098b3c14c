WITH grid AS (
    SELECT user_id, unnest(generate_series(
               TIMESTAMP '2023-01-01', TIMESTAMP '2024-07-01', INTERVAL 3 MONTH)) AS snapshot_dt
    FROM (SELECT DISTINCT user_id FROM {audiences})
), versions AS (
    SELECT user_id, exported_at, max(line_id) AS line_id FROM user_profiles GROUP BY ALL
)
SELECT grid.user_id, snapshot_dt, line_id AS profile_line_id, datetime AS last_event_dt
FROM grid
ASOF LEFT JOIN versions ON grid.user_id = versions.user_id AND snapshot_dt >= exported_at
ASOF LEFT JOIN group_log ON grid.user_id = group_log.user_id AND snapshot_dt >= datetime
