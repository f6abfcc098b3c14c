-- Without the hash keys, whose values SQL cannot state.
WITH seen AS (
    SELECT DISTINCT user_id, delivery
    FROM {parsed_lines}
    WHERE rejected_reason IS NULL AND user_id IS NOT NULL
), deliveries AS (
    SELECT delivery, lag(delivery) OVER w AS earlier, lead(delivery) OVER w AS later
    FROM (SELECT DISTINCT delivery FROM {parsed_lines})
    WINDOW w AS (ORDER BY delivery)
)
SELECT user_id, delivery, 'appeared' AS status
FROM seen s JOIN deliveries USING (delivery)
WHERE NOT EXISTS (FROM seen WHERE user_id = s.user_id AND delivery = earlier)
UNION ALL
SELECT user_id, later, 'vanished'
FROM seen s JOIN deliveries USING (delivery)
WHERE later IS NOT NULL AND NOT EXISTS (FROM seen WHERE user_id = s.user_id AND delivery = later)
