-- Findings on the current snapshot that several statements use.
screened AS (
    SELECT
        *,
        coalesce(abs(order_total - own_total) > 0.01, true) AS bad_total,
        count(order_id) OVER (PARTITION BY order_id) > 1 AS repeated_id,
        bad_header OR no_items OR bad_item OR bad_total OR repeated_id AS quarantined
    FROM typed
),
unreconciled AS (
    SELECT
        order_id, order_total,
        if(order_id IS NULL, NULL, sum(own_total) OVER (PARTITION BY order_id))::DECIMAL(30, 2) AS item_total
    FROM typed
    QUALIFY (abs(order_total - item_total) <= 0.01) IS NOT TRUE
),
unreconciled_by_text AS (
    SELECT if(raw.order_id IS NULL, NULL, sum(own_total) OVER (PARTITION BY raw.order_id)) AS item_total
    FROM typed
    QUALIFY (abs(order_total - item_total) <= 0.01) IS NOT TRUE
),
raw_leaders AS (
    SELECT week_start, code
    FROM lines
    WHERE week_start IS NOT NULL AND code IS NOT NULL AND line_revenue IS NOT NULL
    GROUP BY week_start, code
    QUALIFY sum(line_revenue) = max(sum(line_revenue)) OVER (PARTITION BY week_start)
),
keyed_rows AS (
    SELECT 'raw_orders' AS relation, 'order_id' AS key_column, to_json({order_id: order_id}) AS required
    FROM raw_orders
    UNION ALL
    SELECT 'stg_orders', 'order_id',
        to_json(struct_pack(order_id, customer_id, customer_name, order_date, order_total, order_items := len(document)))
    FROM typed
    UNION ALL
    SELECT 'fct_orders', 'order_id', to_json(struct_pack(order_id, customer_id, order_date, order_total)) FROM typed
    UNION ALL
    SELECT unnest(['stg_customers', 'dim_customer']), 'customer_id', to_json(struct_pack(customer_id, customer_name))
    FROM customers
    UNION ALL
    SELECT 'stg_order_items', 'order_item_id', to_json(line)
    FROM (SELECT * EXCLUDE (raw, week_start, code, label, is_sound) FROM lines) AS line
    UNION ALL
    SELECT 'fct_order_items', 'order_item_id', to_json(line)
    FROM (SELECT * EXCLUDE (raw, week_start, code, label, is_sound, product_name) FROM lines) AS line
    UNION ALL
    SELECT 'dim_product', 'product_id', to_json(products) FROM products
    UNION ALL
    SELECT 'agg_weekly_product', 'product_id', to_json(weekly) FROM weekly
),
required_values AS (
    SELECT relation, column_name, json_extract_string(required, key_column) AS row_key,
        json_extract_string(required, column_name) IS NULL AS is_null, column_name = key_column AS is_key
    FROM (SELECT *, unnest(json_keys(required)) AS column_name FROM keyed_rows)
),
key_counts AS (
    SELECT relation, column_name, row_key AS key_value, count(*) AS n
    FROM required_values
    WHERE is_key AND NOT is_null AND relation <> 'agg_weekly_product'
    GROUP BY ALL
),
recomputed_weekly AS (
    SELECT *, (rank() OVER (PARTITION BY week_start ORDER BY revenue DESC) = 1)::INTEGER AS is_top_seller FROM sales
)
