SELECT group_id, user_id, (row_number() OVER w)::INT AS seq, user_id_from, event, event_dt,
       lag(event) OVER w AS previous_event, lag(event_dt) OVER w AS previous_event_dt
FROM {stored_events}
WINDOW w AS (PARTITION BY group_id, user_id
             ORDER BY event_dt NULLS LAST, event NULLS LAST, user_id_from NULLS LAST)
