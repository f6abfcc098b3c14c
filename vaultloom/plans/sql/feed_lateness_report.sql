WITH feed AS (
    SELECT batch_no, epoch_us(landed_at) - epoch_us(f.datetime) AS delay,
           l.group_id IS NOT NULL OR batch_no > min(batch_no) OVER (
               PARTITION BY f.group_id, f.user_id, f.user_id_from, f.event, f.datetime) AS known
    FROM group_log_feed f
    LEFT JOIN (SELECT DISTINCT * FROM group_log) l
        ON f.group_id = l.group_id
       AND f.user_id IS NOT DISTINCT FROM l.user_id
       AND f.user_id_from IS NOT DISTINCT FROM l.user_id_from
       AND f.event IS NOT DISTINCT FROM l.event
       AND f.datetime IS NOT DISTINCT FROM l.datetime
)
SELECT batch_no, count(*) AS row_count,
       count(*) FILTER (delay IS NULL) AS undated_rows,
       count(*) FILTER (delay < 0) AS early_rows,
       count(*) FILTER (delay BETWEEN 0 AND 900000000) AS on_time_rows,
       count(*) FILTER (delay > 900000000) AS late_rows,
       floor(max(delay) * 0.000001)::BIGINT AS max_delay_seconds,
       count(*) FILTER (known) AS known_rows
FROM feed
GROUP BY batch_no
