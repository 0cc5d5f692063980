-- The models of one set of raw rows. `raw` keeps each row as delivered, and `items` its typed lines.
${p}parsed AS (
    SELECT
        source AS raw,
        try_cast(source.customer_id AS DECIMAL(38, 0)) AS customer_id,
        nullif(trim(source.customer_name, ' '), '') AS customer_name,
        trim(replace(source.customer_phone, '"', ''), ' ') AS bare_phone,
        if(upper(bare_phone) IN ('', 'N/A', 'NULL', '123456'), NULL, bare_phone) AS customer_phone,
        lower(trim(source.customer_email, ' ')) AS bare_email,
        if(regexp_full_match(bare_email, '[a-z0-9._%+-]+@[a-z0-9.-]+[.][a-z]{2,}'), bare_email, NULL) AS customer_email,
        try_cast(source.order_id AS DECIMAL(38, 0)) AS order_id,
        try_cast(regexp_extract(source.order_date, '^\d{4}-\d{2}-\d{2}$') AS DATE) AS order_date,
        try_cast(source.order_total AS DECIMAL(18, 2)) AS order_total,
        if(json_valid(source.order_items), source.order_items, NULL)::JSON AS document
    FROM ${source} AS source
),
${p}typed AS (
    SELECT
        * EXCLUDE (bare_phone, bare_email),
        date_trunc('week', order_date)::DATE AS week_start,
        list_transform(json_extract(if(json_type(document) = 'ARRAY', document, NULL), '$[*]'), lambda item, place: {
            line_number: (place - 1)::INTEGER,
            code: json_extract_string(item, '$.product_id'),
            label: json_extract_string(item, '$.product_name'),
            quantity: try_cast(json_extract_string(item, '$.quantity') AS DECIMAL(18, 0)),
            unit_price: try_cast(json_extract_string(item, '$.price') AS DECIMAL(18, 2)),
            is_sound: coalesce(
                json_type(item, '$.product_id') = 'VARCHAR'
                AND json_type(item, '$.product_name') = 'VARCHAR'
                AND regexp_matches(json_extract_string(item, '$.product_id'), '[^ ]')
                AND regexp_matches(json_extract_string(item, '$.product_name'), '[^ ]')
                AND regexp_full_match(json_extract_string(item, '$.quantity'), '0*[1-9]\d{0,17}(\.0+)?')
                AND regexp_full_match(json_extract_string(item, '$.price'), '0*\d{1,16}(\.\d\d?)?'),
                false
            )
        }) AS items,
        list_sum(list_transform(items, lambda line: line.quantity::DECIMAL(20, 0) * line.unit_price)) AS own_total,
        NOT coalesce(
            regexp_full_match(raw.customer_id || ':' || raw.order_id, '\d+:\d+')
            AND regexp_full_match(raw.order_total, '0*\d{1,16}(\.\d\d?)?')
            AND customer_name IS NOT NULL
            AND order_date IS NOT NULL,
            false
        ) AS bad_header,
        coalesce(len(items), 0) = 0 AS no_items,
        coalesce(len(list_filter(items, lambda line: NOT line.is_sound)), 0) > 0 AS bad_item
    FROM ${p}parsed
),
${p}lines AS (
    SELECT
        *,
        order_id || ':' || line_number AS order_item_id,
        nullif(trim(code, ' '), '') AS product_id,
        nullif(trim(label, ' '), '') AS product_name,
        (quantity::DECIMAL(20, 0) * unit_price)::DECIMAL(20, 2) AS line_revenue
    FROM (SELECT raw, order_id, customer_id, order_date, week_start, unnest(items, max_depth := 2) FROM ${p}typed)
),
${p}customers AS (
    SELECT DISTINCT ON (customer_id) customer_id, customer_name, customer_phone, customer_email
    FROM ${p}typed
    ORDER BY order_date DESC, order_id DESC, customer_name DESC, customer_phone DESC, customer_email DESC
),
${p}products AS (
    SELECT DISTINCT ON (product_id) product_id, product_name
    FROM ${p}lines
    ORDER BY order_date DESC, order_id DESC, line_number DESC, product_name DESC
),
${p}sales AS (
    SELECT
        week_start,
        product_id,
        sum(quantity)::DECIMAL(28, 0) AS units_sold,
        count(DISTINCT order_id) AS order_count,
        sum(line_revenue)::DECIMAL(30, 2) AS revenue
    FROM ${p}lines
    GROUP BY ALL
),
${p}weekly AS (
    SELECT
        week_start, product_id, product_name, units_sold, order_count, revenue,
        (revenue IS NOT NULL AND rank() OVER (PARTITION BY week_start ORDER BY revenue DESC) = 1)::INTEGER
            AS is_top_seller
    FROM ${p}sales NATURAL JOIN ${p}products
)
