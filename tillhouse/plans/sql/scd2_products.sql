SELECT product_id, snapshot_date, product_name, category, unit_price, scd_hash, valid_from, valid_to, is_current
FROM bronze_products JOIN opened_versions USING (row_id)
WHERE dimension = 'products'
