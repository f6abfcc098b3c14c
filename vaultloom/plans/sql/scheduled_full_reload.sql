WITH lines AS (
    SELECT *, rejected_reason IS NULL AS staged,
           staged AND user_id IS NOT NULL
               AND bool_or(staged AND event = 'create') OVER (PARTITION BY delivery, group_id)
               AS resolved
    FROM {parsed_lines}
)
SELECT delivery,
       count(*) FILTER (staged) AS staged_rows,
       count(*) FILTER (NOT staged) AS rejected_rows,
       count(DISTINCT user_id) FILTER (staged) AS user_rows,
       count(DISTINCT group_id) FILTER (staged AND event = 'create') AS group_rows,
       count(DISTINCT (group_id, user_id)) FILTER (resolved) AS link_rows,
       count(DISTINCT (group_id, user_id, user_id_from, event, datetime)) FILTER (resolved)
           AS satellite_rows
FROM lines
GROUP BY delivery
