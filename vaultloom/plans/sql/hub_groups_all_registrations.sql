-- Without the hash keys, whose values SQL cannot state.
SELECT *, count(*) OVER (PARTITION BY group_id) AS registrations,
       TIMESTAMP '2024-07-01' AS load_dt, 's3' AS load_src
FROM (SELECT DISTINCT group_id, datetime AS registration_dt FROM group_log WHERE event = 'create')
