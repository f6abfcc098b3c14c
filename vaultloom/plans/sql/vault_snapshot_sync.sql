WITH landing_lines AS (FROM landing_snapshots),
     lines AS (FROM {parsed_lines}),
     events AS (
         SELECT *, bool_or(event = 'create') OVER (PARTITION BY delivery, group_id)
                   AND user_id IS NOT NULL AS resolved
         FROM lines WHERE rejected_reason IS NULL
     ),
     vaults AS (
         SELECT delivery, 's_auth_history' AS table_name, group_id, user_id, user_id_from, event,
                datetime AS event_dt
         FROM events WHERE resolved
         UNION
         SELECT delivery, 'l_user_group_activity', group_id, user_id, NULL, NULL, NULL
         FROM events WHERE resolved
         UNION
         SELECT delivery, 'h_users', NULL, user_id, NULL, NULL, NULL
         FROM events WHERE user_id IS NOT NULL
         UNION
         SELECT delivery, 'h_groups', group_id, NULL, NULL, NULL, min(datetime)
         FROM events WHERE event = 'create' GROUP BY delivery, group_id
     ),
     successors AS (
         SELECT delivery, lead(delivery) OVER (ORDER BY delivery) AS successor
         FROM (SELECT DISTINCT delivery FROM lines)
     ),
     carried AS (
         SELECT successor AS delivery, vaults.* EXCLUDE (delivery)
         FROM vaults JOIN successors USING (delivery) WHERE successor IS NOT NULL
     )
SELECT *, 'insert' AS change FROM (FROM vaults EXCEPT FROM carried)
UNION ALL
SELECT *, 'delete' FROM (FROM carried EXCEPT FROM vaults)
