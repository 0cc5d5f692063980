SELECT
    order_id,
    order_total,
    own_total::DECIMAL(30, 2) AS item_total,
    (order_total - own_total)::DECIMAL(31, 2) AS gap,
    (abs(gap) = 0.01) IS TRUE AS within_tolerance
FROM typed
WHERE gap IS DISTINCT FROM 0
