WITH staged AS (SELECT DISTINCT * FROM group_log WHERE user_id IS NOT NULL),
     in_vault AS {stored_events}
SELECT group_id,
       count(*) FILTER (side = 'staged') AS staged_events,
       count(*) FILTER (side = 'stored') AS stored_events,
       count(*) FILTER (side = 'missing') AS missing_in_vault,
       count(*) FILTER (side = 'extra') AS extra_in_vault
FROM (
    SELECT group_id, 'staged' AS side FROM staged
    UNION ALL SELECT group_id, 'stored' FROM in_vault
    UNION ALL SELECT group_id, 'missing' FROM (FROM staged EXCEPT FROM in_vault)
    UNION ALL SELECT group_id, 'extra' FROM (FROM in_vault EXCEPT FROM staged)
)
GROUP BY group_id
