WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS orders
    FROM (SELECT DISTINCT order_id, product_id FROM lines WHERE order_id IS NOT NULL AND product_id IS NOT NULL)
)
SELECT
    a.product_id AS product_a, b.product_id AS product_b, count(*) AS together, a.orders AS orders_a, b.orders AS orders_b,
    together * (SELECT count(DISTINCT order_id) FROM members) / (orders_a * orders_b) AS lift
FROM members AS a JOIN members AS b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY product_a, product_b, orders_a, orders_b
HAVING together >= 2
