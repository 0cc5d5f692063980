SELECT
    product_id,
    count(*) AS weeks,
    regr_slope(ln(units), ln(cents / units / 100)) AS elasticity,
    regr_intercept(ln(units), ln(cents / units / 100)) AS intercept
FROM (
    SELECT product_id, week_start, sum(quantity)::HUGEINT AS units, (sum(line_revenue) * 100)::HUGEINT AS cents
    FROM lines
    WHERE product_id IS NOT NULL AND week_start IS NOT NULL AND quantity > 0 AND unit_price > 0
    GROUP BY ALL
)
GROUP BY product_id
HAVING weeks >= 8
    AND 100 * arg_max([cents, units], cents / units)[1] * arg_min([cents, units], cents / units)[2]
        > 101 * arg_min([cents, units], cents / units)[1] * arg_max([cents, units], cents / units)[2]
