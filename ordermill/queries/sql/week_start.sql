SELECT order_date, count(*) AS order_rows, week_start FROM typed GROUP BY ALL
