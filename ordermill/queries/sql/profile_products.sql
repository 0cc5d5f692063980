SELECT code AS product_id, label AS product_name, count(*) AS line_items, count(DISTINCT unit_price) AS distinct_prices
FROM lines
GROUP BY code, label
