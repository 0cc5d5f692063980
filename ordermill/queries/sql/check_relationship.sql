SELECT *, count(*) AS child_rows
FROM (
    SELECT 'fct_orders' AS relation, 'customer_id' AS column_name, customer_id::VARCHAR AS key_value
    FROM typed ANTI JOIN prior_customers USING (customer_id)
    UNION ALL
    SELECT 'fct_order_items', 'customer_id', customer_id::VARCHAR
    FROM lines ANTI JOIN prior_customers USING (customer_id)
    UNION ALL
    SELECT 'fct_order_items', 'order_id', order_id::VARCHAR FROM lines ANTI JOIN prior_typed USING (order_id)
    UNION ALL
    SELECT 'fct_order_items', 'product_id', product_id FROM lines ANTI JOIN prior_products USING (product_id)
    UNION ALL
    SELECT 'agg_weekly_product', 'product_id', product_id FROM weekly ANTI JOIN prior_products USING (product_id)
)
WHERE key_value IS NOT NULL
GROUP BY ALL
