SELECT group_id, count(*) FILTER (event <> 'leave') AS members,
       count(*) FILTER (event = 'leave') AS former_members, max(datetime) AS last_event_dt
FROM {last_membership_events}
GROUP BY group_id
