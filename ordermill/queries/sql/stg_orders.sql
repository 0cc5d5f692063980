SELECT
    customer_id, customer_name, raw.customer_phone, raw.customer_email, order_id, order_date, order_total,
    CASE
        WHEN json_type(document) IN ('ARRAY', 'OBJECT') THEN lower(json_type(document))
        WHEN document IS NOT NULL THEN 'scalar'
    END AS items_kind,
    len(items)::INTEGER AS item_count
FROM typed
