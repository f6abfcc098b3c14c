WITH events AS (
    SELECT group_id, user_id, user_id_from, event, datetime, bool_or(stored) AS stored
    FROM (SELECT *, true AS stored FROM group_log
          UNION ALL BY NAME
          SELECT *, false AS stored FROM {accepted_feed})
    GROUP BY ALL
)
SELECT datetime::DATE AS part_date, count(*) FILTER (stored) AS rows_before,
       count(*) FILTER (NOT stored) AS rows_added, count(*) AS rows_after
FROM events
GROUP BY part_date
