WITH prices AS (
    SELECT product_id, week_start, unit_price, count(*) AS n
    FROM lines
    WHERE product_id IS NOT NULL AND week_start IS NOT NULL AND unit_price IS NOT NULL
    GROUP BY ALL
),
weeks AS (
    SELECT
        product_id, week_start, sum(n) AS all_lines, max(n) AS usual_lines,
        first(unit_price ORDER BY n DESC, unit_price DESC) AS usual_price
    FROM prices
    GROUP BY ALL
)
SELECT
    product_id, min(week_start) AS first_week, max(week_start) AS last_week, usual_price,
    sum(all_lines)::BIGINT AS lines, sum(all_lines - usual_lines)::BIGINT AS other_price_lines
FROM (
    SELECT
        *,
        row_number() OVER (PARTITION BY product_id ORDER BY week_start)
            - row_number() OVER (PARTITION BY product_id, usual_price ORDER BY week_start) AS run
    FROM weeks
)
GROUP BY product_id, usual_price, run
