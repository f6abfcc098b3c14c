SELECT date_trunc('hour', landed_at) AS landing_hour,
       count(group_id) FILTER (coalesce(length(event), 0) <= 50) AS accepted_rows,
       count(*) - count(group_id) AS not_null_rows,
       count(group_id) FILTER (length(event) > 50) AS too_long_rows
FROM group_log_feed
GROUP BY landing_hour
