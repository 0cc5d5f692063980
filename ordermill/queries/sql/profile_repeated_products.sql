SELECT count(*) AS duplicate_product_orders
FROM (SELECT list_transform(items, lambda line: line.code) AS codes FROM typed)
WHERE list_unique(codes) < list_count(codes)
