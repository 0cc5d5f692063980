WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL
    SELECT false, doc_id, text FROM documents
), split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), widths AS (
    SELECT list(DISTINCT least(len(words), 10)) AS widths FROM split WHERE is_item AND len(words) > 0
), sized AS (
    SELECT *, unnest(CASE WHEN is_item THEN [least(len(words), 10)] ELSE (SELECT widths FROM widths) END) AS width
    FROM split
), runs AS (
    SELECT is_item, id, width, unnest(range(1, len(words) - width + 2)) AS first,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS run
    FROM sized WHERE width > 0
), hits AS (
    SELECT doc.id, item.id::VARCHAR AS item_id, unnest(range(doc.first, doc.first + doc.width)) AS word
    FROM runs AS doc JOIN runs AS item ON doc.run = item.run
    WHERE item.is_item AND NOT doc.is_item
)
SELECT
    id AS doc_id,
    any_value(len(words)) AS n_words,
    count(DISTINCT word) AS n_hit,
    count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    count(word) > 0 AS contaminated
FROM (SELECT * FROM split WHERE NOT is_item) LEFT JOIN hits USING (id)
GROUP BY id
