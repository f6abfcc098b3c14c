SELECT user_id, exported_at, chat_name, country, age
FROM {latest_users}
WHERE is_deleted IS NOT TRUE
