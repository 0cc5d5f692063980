SELECT * FROM (VALUES
    ('raw', (SELECT count(*) FROM raw_orders)),
    ('customers', (SELECT count(*) FROM customers)),
    ('products', (SELECT count(*) FROM products)),
    ('orders', (SELECT count(*) FROM typed)),
    ('items', (SELECT count(*) FROM lines))
) AS counted(object_name, row_count)
