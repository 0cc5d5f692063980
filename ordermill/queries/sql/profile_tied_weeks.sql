SELECT count(*) AS tied_weeks FROM (SELECT week_start FROM raw_leaders GROUP BY ALL HAVING count(*) > 1)
