-- Every line of the log object with its typed fields and, if it is refused, the reason.
WITH split AS (
    SELECT line_id, delivery, line, string_split(line, ',') AS f
    FROM landing_lines
    WHERE object_key = 'group_log.csv'
)
SELECT * FROM {typed_fields}
