-- Tiers as of 2024-07-01. The log is one load, and each batch of the feed another.
WITH loaded AS (
    SELECT datetime, 'log' AS load FROM group_log
    UNION ALL
    SELECT datetime, batch_no::VARCHAR FROM {accepted_feed}
), tiered AS (
    SELECT *,
           CASE
               WHEN datetime < DATE '2023-01-01' THEN 'year'
               WHEN datetime < DATE '2024-05-01' THEN 'month'
               WHEN datetime IS NOT NULL THEN 'day'
           END AS tier
    FROM loaded
)
SELECT tier, date_trunc(tier, datetime)::DATE AS part_date, count(*) AS row_count,
       count(DISTINCT load) AS loads_before, IF(loads_before >= 4, 1, loads_before) AS loads_after
FROM tiered
GROUP BY 1, 2
