WITH items AS (
    SELECT item_id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words
    FROM benchmark
), item_starts AS (
    SELECT *, least(len(words), 5) AS width, unnest(range(1, len(words) - width + 2)) AS place
    FROM items
    WHERE len(words) >= 3
), item_shingles AS (
    SELECT DISTINCT item_id, width, words[place : place + width - 1] AS shingle
    FROM item_starts
), split AS (
    SELECT doc_id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words
    FROM documents
), runs AS (
    SELECT doc_id, list(word) OVER ahead AS run
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
), shingles AS (
    SELECT DISTINCT doc_id, run[1 : width] AS shingle
    FROM runs, (SELECT DISTINCT width FROM item_shingles)
), contained AS (
    SELECT doc_id, item_id, count(*) / size AS containment
    FROM shingles
    JOIN (SELECT *, count(*) OVER (PARTITION BY item_id) AS size FROM item_shingles) USING (shingle)
    GROUP BY doc_id, item_id, size
    HAVING 5 * count(*) >= 4 * size
)
SELECT
    doc_id,
    count(containment) > 0 AS contaminated,
    count(containment) AS n_items,
    coalesce(max(containment), 0) AS containment
FROM documents LEFT JOIN contained USING (doc_id)
GROUP BY doc_id
