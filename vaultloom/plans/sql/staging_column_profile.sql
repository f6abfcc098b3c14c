WITH names AS (
    SELECT unnest(['group_id', 'user_id', 'user_id_from', 'event', 'datetime']) AS column_name
), frequencies AS (
    SELECT column_name, count(*) AS n
    FROM (UNPIVOT (SELECT COLUMNS(*)::TEXT FROM group_log) ON COLUMNS(*)
          INTO NAME column_name VALUE content)
    GROUP BY column_name, content
)
SELECT column_name, (SELECT count(*) FROM group_log) AS row_count,
       ((SELECT count(*) FROM group_log) - coalesce(sum(n), 0))::BIGINT AS null_count,
       count(n) AS distinct_count, count(*) FILTER (n = 1) AS single_count,
       coalesce(max(n), 0) AS top_count
FROM names LEFT JOIN frequencies USING (column_name)
GROUP BY column_name
