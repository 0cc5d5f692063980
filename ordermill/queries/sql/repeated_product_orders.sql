SELECT
    order_id,
    trim(code, ' ') AS product_id,
    count(*) AS lines,
    min(line_number) AS first_line,
    sum(quantity)::DECIMAL(28, 0) AS units,
    count(DISTINCT unit_price) AS distinct_prices
FROM (SELECT row_id, order_id, unnest(items, max_depth := 2) FROM (SELECT row_number() OVER () AS row_id, * FROM typed))
WHERE product_id <> ''
GROUP BY row_id, order_id, product_id
HAVING count(*) > 1
