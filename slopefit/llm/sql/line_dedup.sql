WITH split AS (
    SELECT doc_id, source, string_split(nullif(text, ''), chr(10)) AS pieces
    FROM documents
), lines AS (
    SELECT *, trim(line, concat(' ', chr(9), chr(11), chr(12), chr(13))) AS trimmed
    FROM (
        SELECT doc_id, source, unnest(pieces) AS line, generate_subscripts(pieces, 1) AS place
        FROM split
    )
), judged AS (
    SELECT *, trimmed <> '' AND count(DISTINCT source) OVER (PARTITION BY trimmed) >= 10 AS removed
    FROM lines
)
SELECT
    doc_id,
    coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT removed), left(text, 0)) AS text,
    count(line) AS n_lines,
    count(*) FILTER (removed) AS n_removed
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id, documents.text
