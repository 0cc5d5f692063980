SELECT *, (rank() OVER (ORDER BY revenue DESC))::INTEGER AS place FROM weekly WHERE week_start = DATE '2024-05-27'
