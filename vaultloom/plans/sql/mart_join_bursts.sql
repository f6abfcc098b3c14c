WITH entries AS (
    SELECT group_id, min(datetime) AS t
    FROM {membership_events}
    WHERE event = 'add'
    GROUP BY group_id, user_id
), spans AS (
    SELECT group_id, t AS burst_start,
           count(*) OVER (PARTITION BY group_id ORDER BY epoch_us(t)
                          RANGE BETWEEN CURRENT ROW AND 599999999 FOLLOWING) AS peak_joins,
           count(*) OVER (PARTITION BY group_id) AS total_joins
    FROM entries
)
SELECT *
FROM spans
WHERE peak_joins >= 10
QUALIFY row_number() OVER (PARTITION BY group_id ORDER BY peak_joins DESC, burst_start) = 1
