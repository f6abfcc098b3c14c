-- Without the hash keys, whose values SQL cannot state.
SELECT *, TIMESTAMP '2024-07-01' AS load_dt, 's3' AS load_src FROM {created_groups}
