SELECT
    (row_number() OVER (ORDER BY count(*) DESC, customer_phone NULLS FIRST))::INTEGER AS place,
    customer_phone,
    count(*) AS records
FROM raw_orders
GROUP BY customer_phone
QUALIFY place <= 20
