WITH ordered AS (
    SELECT *, lag(event, 1, 'leave') OVER (
                  PARTITION BY group_id, user_id
                  ORDER BY datetime, list_position(['create', 'add', 'leave'], event)) AS earlier
    FROM (SELECT DISTINCT group_id, user_id, event, datetime FROM {membership_events})
)
SELECT group_id, user_id, event, datetime,
       CASE
           WHEN datetime < registration_dt THEN 'before_registration'
           WHEN event = 'leave' AND earlier = 'leave' THEN 'leave_without_join'
           WHEN event <> 'leave' AND earlier <> 'leave' THEN 'repeated_join'
       END AS problem
FROM ordered LEFT JOIN {created_groups} USING (group_id)
WHERE problem IS NOT NULL
