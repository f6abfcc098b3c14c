SELECT group_id, user_id, user_id_from, event, datetime
FROM {parsed_lines}
WHERE rejected_reason IS NULL
