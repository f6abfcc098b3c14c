SELECT *
FROM {membership_events}
QUALIFY row_number() OVER (
    PARTITION BY group_id, user_id ORDER BY datetime DESC, event = 'leave' DESC) = 1
