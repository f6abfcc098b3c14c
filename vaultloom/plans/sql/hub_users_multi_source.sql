-- Without the hash keys, whose values SQL cannot state.
WITH sightings(user_id, seen_at, priority, source) AS (
    SELECT user_id, exported_at, 1, 'users' FROM user_profiles
    UNION ALL SELECT unnest([user_id, user_id_from]), datetime, 2, 'group_log' FROM group_log
    UNION ALL SELECT unnest([sender_id, recipient_id]), sent_at, 3, 'dialogs' FROM dialogs
    UNION ALL SELECT admin_id, exported_at, 4, 'groups' FROM group_profiles
)
SELECT user_id, arg_min(source, priority) AS load_src,
       count(DISTINCT source)::INT AS source_count, min(seen_at) AS first_seen
FROM sightings
WHERE user_id IS NOT NULL
GROUP BY user_id
