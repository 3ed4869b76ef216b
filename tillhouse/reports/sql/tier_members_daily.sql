SELECT midnight::DATE AS as_of_day, loyalty_tier, count(*) AS member_count,
       count(*) / sum(count(*)) OVER (PARTITION BY midnight) AS member_share
FROM generate_series(TIMESTAMP '2025-03-01', TIMESTAMP '2026-08-31', INTERVAL 1 DAY) AS days (midnight)
JOIN scd2_customers ON valid_from <= midnight AND midnight < coalesce(valid_to, 'infinity')
GROUP BY midnight, loyalty_tier
