SELECT delivery, object_key, count(*) AS line_count, sum(strlen(line))::BIGINT AS byte_count
FROM landing_lines
WHERE object_key IN ('dialogs.csv', 'groups.csv', 'users.csv', 'group_log.csv')
GROUP BY delivery, object_key
