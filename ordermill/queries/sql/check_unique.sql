SELECT * FROM key_counts WHERE n > 1
