SELECT event_dt::DATE AS part_date, count(*) AS row_count,
       min(event_dt) AS first_event_dt, max(event_dt) AS last_event_dt
FROM wh_s_auth_history
GROUP BY part_date
