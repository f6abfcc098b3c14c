-- Without the hash keys, whose values SQL cannot state.
SELECT *, inviter_id IN (SELECT user_id FROM {audiences}) AS inviter_in_hub
FROM (
    SELECT group_id, user_id_from AS inviter_id, user_id AS invitee_id,
           min(datetime) AS first_invited_at
    FROM group_log
    WHERE event = 'add' AND user_id IS NOT NULL AND user_id_from IS NOT NULL
    GROUP BY ALL
)
