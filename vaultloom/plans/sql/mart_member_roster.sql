SELECT group_id, user_id, datetime AS last_joined_at, chat_name, country, group_name,
       (admin_id = user_id) IS TRUE AS is_admin
FROM {last_membership_events}
LEFT JOIN {latest_users} USING (user_id)
LEFT JOIN {stream_group_profile_upsert} USING (group_id)
WHERE event <> 'leave' AND is_deleted IS NOT TRUE
