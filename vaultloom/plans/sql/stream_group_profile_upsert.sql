SELECT group_id, exported_at, admin_id, group_name, is_private,
       count(*) OVER (PARTITION BY group_id) AS versions_seen
FROM group_profiles
WHERE group_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY group_id ORDER BY exported_at DESC, line_id DESC) = 1
