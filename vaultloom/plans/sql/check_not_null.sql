SELECT *, null_rows = 0 AS passed
FROM (
    SELECT batch_no, 'group_id' AS column_name, count(*) AS checked_rows,
           count(*) - count(group_id) AS null_rows
    FROM group_log_feed GROUP BY batch_no
    UNION ALL
    SELECT batch_no, 'user_id', count(*), count(*) - count(user_id)
    FROM group_log_feed GROUP BY batch_no
)
