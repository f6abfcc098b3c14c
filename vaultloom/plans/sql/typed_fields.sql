-- Types and judges the list of fields `f` in a relation named `split`.
SELECT * EXCLUDE (f),
       try_cast(f[1] AS BIGINT) AS group_id,
       try_cast(f[2] AS BIGINT) AS user_id,
       try_cast(f[3] AS BIGINT) AS user_id_from,
       nullif(f[4], '') AS event,
       try_cast(f[5] AS TIMESTAMP) AS datetime,
       CASE
           WHEN len(f) <> 5 THEN 'field_count'
           WHEN len([x FOR x IN f[1:3] IF x <> '' AND NOT (
                    regexp_full_match(x, '[+-]?[0-9]+') AND try_cast(x AS BIGINT) IS NOT NULL
                )]) > 0 THEN 'bad_type'
           WHEN f[5] <> '' AND NOT (
                    regexp_full_match(
                        f[5], '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
                    AND f[5] NOT LIKE '0000%'
                    AND try_cast(f[5] AS TIMESTAMP) IS NOT NULL
                ) THEN 'bad_type'
           WHEN f[1] = '' THEN 'not_null'
           WHEN length(f[4]) > 50 THEN 'too_long'
       END AS rejected_reason
FROM split
