WITH touched AS (
    (SELECT week_start, raw FROM typed EXCEPT ALL SELECT week_start, raw FROM prior_typed)
    UNION ALL
    (SELECT week_start, raw FROM prior_typed EXCEPT ALL SELECT week_start, raw FROM typed)
)
SELECT *, EXISTS (FROM touched WHERE touched.week_start IS NOT DISTINCT FROM weekly.week_start) AS refreshed FROM weekly
