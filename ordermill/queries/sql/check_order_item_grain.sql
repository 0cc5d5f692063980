SELECT order_id, line_number, count(*) AS n FROM lines GROUP BY ALL HAVING n > 1
