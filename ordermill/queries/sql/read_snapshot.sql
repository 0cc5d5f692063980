SELECT * EXCLUDE (fault) FROM delivered
