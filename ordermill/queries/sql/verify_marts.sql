SELECT * FROM (VALUES
    ('raw', (SELECT count(*) FROM raw_orders)),
    ('customers', (SELECT count(*) FROM customers)),
    ('products', (SELECT count(*) FROM products)),
    ('orders', (SELECT count(*) FROM typed)),
    ('items', (SELECT count(*) FROM lines)),
    ('weeks', (SELECT count(DISTINCT week_start) FROM weekly)),
    ('week_product_rows', (SELECT count(*) FROM weekly)),
    ('missing_phones', (SELECT count(*) - count(customer_phone) FROM customers)),
    ('missing_emails', (SELECT count(*) - count(customer_email) FROM customers))
) AS figures(figure, n)
