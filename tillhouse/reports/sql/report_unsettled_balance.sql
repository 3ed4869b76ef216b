WITH open_days AS (
    SELECT payment_method, amount, payment_date::DATE AS paid_on,
           unnest(generate_series(
               greatest(payment_date::DATE, DATE '2025-03-01'),
               least(settle_date::DATE - 1, DATE '2026-08-31'),
               INTERVAL 1 DAY
           ))::DATE AS balance_day
    FROM (SELECT DISTINCT * FROM bronze_payments WHERE payment_date IS NOT NULL)
)
SELECT balance_day, payment_method, count(*) AS open_count, coalesce(sum(amount), 0) AS open_amount,
       count(*) FILTER (balance_day - paid_on >= 5) AS overdue_count,
       coalesce(sum(amount) FILTER (balance_day - paid_on >= 5), 0) AS overdue_amount
FROM open_days
GROUP BY ALL
