SELECT *, if(entity = 'source_empty', source_count = 0, source_count <> fact_count) AS failed
FROM (
    SELECT
        facts,
        entity,
        if(entity = 'items', (SELECT coalesce(sum(len(items)), 0) FROM typed), (SELECT count(*) FROM raw_orders))::BIGINT
            AS source_count,
        fact_count
    FROM (VALUES
        ('current', 'orders', (SELECT count(*) FROM typed)),
        ('current', 'items', (SELECT count(*) FROM lines)),
        ('current', 'source_empty', NULL),
        ('prior', 'orders', (SELECT count(*) FROM prior_typed)),
        ('prior', 'items', (SELECT count(*) FROM prior_lines)),
        ('prior', 'source_empty', NULL)
    ) AS counted(facts, entity, fact_count)
)
