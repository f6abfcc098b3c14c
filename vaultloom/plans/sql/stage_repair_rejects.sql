WITH trimmed AS (
    SELECT line_id, [trim(x, ' ') FOR x IN string_split(line, ',')] AS f
    FROM {parsed_lines}
    WHERE rejected_reason <> 'field_count'
), unquoted AS (
    SELECT line_id, [IF(x LIKE '"%"', substr(x, 2, length(x) - 2), x) FOR x IN f] AS f FROM trimmed
), unmarked AS (
    SELECT line_id, [IF(x IN ('NULL', '\N'), '', x) FOR x IN f] AS f FROM unquoted
), split AS (
    SELECT line_id, list_append(f[1:4], replace(f[5], 'T', ' ')) AS f FROM unmarked
)
SELECT * EXCLUDE (rejected_reason) FROM {typed_fields} WHERE rejected_reason IS NULL
