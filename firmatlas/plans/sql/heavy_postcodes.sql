SELECT snapshot_month, postcode AS cep, count(*) AS estimated_rows,
       (sum(count(*)) OVER (PARTITION BY snapshot_month))::BIGINT AS month_rows
FROM branches WHERE is_active AND postcode IS NOT NULL
GROUP BY snapshot_month, postcode
QUALIFY estimated_rows >= month_rows * 0.0015::DOUBLE
