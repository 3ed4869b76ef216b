SELECT row_id, snapshot_date, product_id, product_name, category, unit_price,
       p.updated_at AS updated_at_raw, parse_time(p.updated_at) AS updated_at
FROM raw_products p
