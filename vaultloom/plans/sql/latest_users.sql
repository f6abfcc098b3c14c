SELECT *
FROM user_profiles
WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY exported_at DESC, line_id DESC) = 1
