WITH days AS (
    SELECT DISTINCT ON (customer_id, order_date) *, [customer_name, customer_phone, customer_email] AS attributes
    FROM typed
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
    ORDER BY order_id DESC, customer_name DESC, customer_phone DESC, customer_email DESC
)
SELECT
    customer_id, customer_name, customer_phone, customer_email,
    (row_number() OVER in_turn)::INTEGER AS version_number,
    order_date AS valid_from,
    lead(order_date) OVER in_turn AS valid_to
FROM (FROM days QUALIFY attributes IS DISTINCT FROM lag(attributes) OVER (PARTITION BY customer_id ORDER BY order_date))
WINDOW in_turn AS (PARTITION BY customer_id ORDER BY order_date)
