WITH versions AS (
    SELECT *
    FROM group_profiles
    WHERE group_id IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY group_id, exported_at)
), changes AS (
    SELECT *
    FROM versions
    QUALIFY admin_id IS DISTINCT FROM lag(admin_id) OVER (PARTITION BY group_id ORDER BY exported_at)
), terms AS (
    SELECT group_id, admin_id, exported_at AS effective_from,
           lead(exported_at) OVER (PARTITION BY group_id ORDER BY exported_at) AS effective_to
    FROM changes
)
SELECT *, EXISTS (FROM group_log l WHERE l.group_id = terms.group_id AND l.user_id = admin_id)
              AS has_activity
FROM terms
WHERE admin_id IS NOT NULL
