WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL
        SELECT true, item_id, text FROM benchmark
    )
), words AS (
    SELECT is_item, id, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM texts
), ahead AS (
    SELECT *, list(word) OVER (
        PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
    ) AS run
    FROM words
), hits AS (
    SELECT doc.id, item.id::VARCHAR AS item, doc.place + unnest(range(len(item.run))) AS place
    FROM (SELECT * FROM ahead WHERE is_item AND len(run) = least(n, 10)) AS item
    JOIN (
        SELECT id, place, run[1:size] AS run
        FROM ahead, (SELECT DISTINCT least(n, 10) AS size FROM words WHERE is_item)
        WHERE NOT is_item
    ) AS doc USING (run)
), found AS (
    SELECT
        id,
        count(DISTINCT place) AS n_hit,
        count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits
    GROUP BY id
)
SELECT
    id AS doc_id,
    len(words) AS n_words,
    coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256,
    found.id IS NOT NULL AS contaminated
FROM texts
LEFT JOIN found USING (id)
WHERE NOT is_item
