-- A group's row comes from the first load that brings its earliest time. The log's batch is null.
WITH creations AS (
    SELECT group_id, datetime, NULL::INT AS batch_no FROM group_log WHERE event = 'create'
    UNION ALL
    SELECT group_id, datetime, batch_no FROM {accepted_feed} WHERE event = 'create'
)
SELECT group_id, datetime AS registration_dt,
       CASE
           WHEN group_id NOT IN (SELECT group_id FROM {created_groups}) THEN 'inserted'
           WHEN batch_no IS NULL THEN 'unchanged'
           ELSE 'updated'
       END AS action,
       batch_no AS last_batch_no
FROM creations
QUALIFY row_number() OVER (
    PARTITION BY group_id ORDER BY datetime NULLS LAST, batch_no NULLS FIRST) = 1
