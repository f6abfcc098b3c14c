WITH stays AS (
    SELECT invited_by IS NOT NULL AS invited, (left_at < '2024-06-01') IS TRUE AS closed,
           (epoch_us(least(left_at, TIMESTAMP '2024-06-01')) - epoch_us(joined_at)) // 86400000000
               AS stay_days
    FROM {sat_membership_effectivity}
    WHERE joined_at < '2024-06-01'
), lengths AS (
    SELECT invited, stay_days::INT AS stay_days,
           (sum(count(*)) OVER (PARTITION BY invited ORDER BY stay_days DESC))::BIGINT AS at_risk,
           count(*) FILTER (closed) AS leaves
    FROM stays
    GROUP BY invited, stays.stay_days
)
SELECT *, product(1 - leaves / at_risk) OVER (PARTITION BY invited ORDER BY stay_days) AS survival
FROM lengths
WHERE leaves > 0
