WITH stays AS {sat_membership_effectivity},
     days AS (
         SELECT group_id, moment::DATE AS event_date,
                count(*) FILTER (opens) AS joins, count(*) FILTER (NOT opens) AS leaves
         FROM (SELECT group_id, joined_at AS moment, true AS opens FROM stays
               UNION ALL
               SELECT group_id, left_at, false FROM stays WHERE left_at IS NOT NULL)
         GROUP BY ALL
     )
SELECT *, (sum(joins - leaves) OVER (PARTITION BY group_id ORDER BY event_date))::BIGINT AS members
FROM days
