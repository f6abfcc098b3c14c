WITH invited AS (FROM group_log WHERE event = 'add' AND user_id <> user_id_from),
     totals AS (SELECT group_id, count(DISTINCT user_id) AS n FROM invited GROUP BY ALL),
     inviters AS (
         SELECT group_id, user_id_from AS inviter_id, count(DISTINCT user_id) AS invitees
         FROM invited
         GROUP BY ALL
     )
SELECT group_id,
       (row_number() OVER (PARTITION BY group_id ORDER BY invitees DESC, inviter_id))::INT AS place,
       inviter_id, invitees, invitees / n AS share
FROM inviters JOIN totals USING (group_id)
QUALIFY place <= 3
