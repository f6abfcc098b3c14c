WITH versions AS (
    SELECT * REPLACE (coalesce(is_deleted, false) AS is_deleted)
    FROM user_profiles
    WHERE user_id IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY user_id, exported_at)
), changes AS (
    SELECT *
    FROM versions
    QUALIFY (chat_name, country, age, is_deleted) IS DISTINCT FROM
            lag((chat_name, country, age, is_deleted)) OVER (
                PARTITION BY user_id ORDER BY exported_at)
)
SELECT user_id, exported_at AS valid_from,
       lead(exported_at) OVER (PARTITION BY user_id ORDER BY exported_at) AS valid_to,
       chat_name, country, age, is_deleted
FROM changes
