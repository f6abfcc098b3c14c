SELECT delivery, line AS rejected_data, rejected_reason
FROM {parsed_lines}
WHERE rejected_reason IS NOT NULL
