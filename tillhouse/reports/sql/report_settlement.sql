SELECT payment_method, settlement_lag_days, count(*) AS payment_count,
       count(*) FILTER (NOT is_valid_settlement_sequence) AS bad_sequence_count,
       count(*) FILTER (amount < 0) AS negative_amount_count, coalesce(sum(amount), 0) AS total_amount,
       if(settlement_lag_days IS NULL, NULL, share) AS cumulative_share
FROM (
    SELECT *, cume_dist() OVER (PARTITION BY payment_method, settlement_lag_days IS NULL ORDER BY settlement_lag_days)
        AS share
    FROM payments_validated
)
GROUP BY ALL
