WITH events AS (
    SELECT group_id, user_id, user_id_from, event, event_dt,
           bool_or(satellite_dt <= '2024-01-01' AND link_dt <= '2024-01-01'
                   AND user_dt <= '2024-01-01' AND group_dt <= '2024-01-01') IS TRUE AS known
    FROM {stored_chains}
    GROUP BY ALL
)
SELECT group_id, count(*) AS events_now, count(*) FILTER (known) AS events_then,
       count(*) FILTER (NOT known AND event_dt <= '2024-01-01') AS backdated_events
FROM events
GROUP BY group_id
