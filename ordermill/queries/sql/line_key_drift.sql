WITH single AS (
    SELECT order_id FROM typed GROUP BY ALL HAVING count(order_id) = 1
    INTERSECT
    SELECT order_id FROM prior_typed GROUP BY ALL HAVING count(order_id) = 1
),
altered AS (
    SELECT order_id
    FROM (
        SELECT order_id, product_id, quantity, unit_price, 1 AS sign FROM lines
        UNION ALL
        SELECT order_id, product_id, quantity, unit_price, -1 FROM prior_lines
    )
    WHERE order_id IS NOT NULL
    GROUP BY order_id, product_id, quantity, unit_price
    HAVING sum(sign) <> 0
)
SELECT
    order_item_id,
    was.product_id AS prior_product_id,
    now.product_id,
    now.order_id NOT IN (FROM altered) AS only_reordered
FROM prior_lines AS was JOIN lines AS now USING (order_item_id)
WHERE was.product_id IS DISTINCT FROM now.product_id AND now.order_id IN (FROM single)
