WITH RECURSIVE entries AS (
    SELECT *
    FROM {membership_events}
    WHERE event <> 'leave'
    QUALIFY row_number() OVER (
        PARTITION BY group_id, user_id ORDER BY datetime, user_id_from NULLS LAST) = 1
), parents AS (
    SELECT e.group_id, e.user_id, p.user_id AS parent_id
    FROM entries e
    LEFT JOIN entries p
        ON e.group_id = p.group_id AND e.user_id_from = p.user_id AND p.datetime < e.datetime
), tree AS (
    SELECT *, user_id AS root_id, 0 AS depth FROM parents WHERE parent_id IS NULL
    UNION ALL
    SELECT p.*, root_id, depth + 1
    FROM parents p JOIN tree ON p.group_id = tree.group_id AND p.parent_id = tree.user_id
)
SELECT * FROM tree
