SELECT * FROM (VALUES
    ('stg_orders', 'view', (SELECT count(*) FROM typed)),
    ('stg_customers', 'view', (SELECT count(*) FROM customers)),
    ('stg_order_items', 'view', (SELECT count(*) FROM lines)),
    ('dim_customer', 'table', (SELECT count(*) FROM customers)),
    ('dim_product', 'table', (SELECT count(*) FROM products)),
    ('fct_orders', 'table', (SELECT count(*) FROM typed)),
    ('fct_order_items', 'table', (SELECT count(*) FROM lines)),
    ('agg_weekly_product', 'view', (SELECT count(*) FROM weekly))
) AS built(model, kind, row_count)
