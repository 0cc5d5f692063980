SELECT count(DISTINCT week_start) AS weeks, count(product_id) AS week_product_rows FROM weekly
