WITH split AS (
    SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents
), lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number FROM split
), filled AS (
    SELECT doc_id, number, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content
    FROM lines WHERE content <> ''
), triples AS (
    SELECT doc_id, number, lead(number, 2) OVER onward AS last_number,
        content, lead(content) OVER onward AS second, lead(content, 2) OVER onward AS third
    FROM filled WINDOW onward AS (PARTITION BY doc_id ORDER BY number)
), later AS (
    SELECT * FROM triples WHERE third IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY content, second, third ORDER BY doc_id, number) > 1
), covered AS (
    SELECT DISTINCT doc_id, unnest(range(number, last_number + 1)) AS number, true AS removed FROM later
), marked AS (
    SELECT *, removed AND lag(removed) OVER (PARTITION BY doc_id ORDER BY number) IS NULL AS opens
    FROM lines LEFT JOIN covered USING (doc_id, number)
)
SELECT
    doc_id,
    CASE WHEN count(line) > 0
        THEN coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (removed IS NULL), '') END AS text,
    count(line) AS n_lines,
    count(removed) AS n_removed,
    (count(*) FILTER (opens))::INTEGER AS n_spans
FROM split LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
