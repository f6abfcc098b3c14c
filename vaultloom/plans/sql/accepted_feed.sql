SELECT * FROM group_log_feed WHERE group_id IS NOT NULL AND coalesce(length(event), 0) <= 50
