SELECT * FROM live_weekly
