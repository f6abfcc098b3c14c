WITH members AS (SELECT *, count(*) OVER (PARTITION BY group_id) AS n FROM {audiences})
SELECT a.group_id AS group_a, b.group_id AS group_b, count(*) AS shared_users,
       a.n AS users_a, b.n AS users_b, count(*) / (a.n + b.n - count(*)) AS jaccard
FROM members a JOIN members b ON a.user_id = b.user_id AND a.group_id < b.group_id
GROUP BY a.group_id, b.group_id, a.n, b.n
