-- The joins that have the same next leave belong to one stay, which the first of them opens.
WITH joins AS (FROM {membership_events} WHERE event <> 'leave'),
     leaves AS (FROM {membership_events} WHERE event = 'leave'),
     stays AS (
         SELECT j.group_id, j.user_id, j.datetime AS joined_at, l.datetime AS left_at,
                j.user_id_from AS invited_by
         FROM joins j
         ASOF LEFT JOIN leaves l
             ON j.group_id = l.group_id AND j.user_id = l.user_id AND j.datetime <= l.datetime
         QUALIFY row_number() OVER (PARTITION BY j.group_id, j.user_id, l.datetime
                                    ORDER BY j.datetime, j.user_id_from NULLS LAST) = 1
     )
SELECT group_id, user_id,
       (row_number() OVER (PARTITION BY group_id, user_id ORDER BY joined_at))::INT AS stay_no,
       joined_at, left_at, invited_by
FROM stays
