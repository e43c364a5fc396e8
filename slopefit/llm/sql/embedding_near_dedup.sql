WITH RECURSIVE vectors AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE list_count(embedding) = len(embedding)
        AND isfinite(list_min(embedding)) AND isfinite(list_max(embedding))
        AND (list_min(embedding) <> 0 OR list_max(embedding) <> 0)
), links AS (
    SELECT one.vec_id, other.vec_id AS other_id
    FROM vectors AS one JOIN vectors AS other ON one.vec_id <> other.vec_id
    WHERE CASE
        WHEN len(one.vector) = len(other.vector)
        THEN list_cosine_similarity(one.vector, other.vector) >= 0.95
    END
), reached AS (
    SELECT vec_id, vec_id AS origin FROM embeddings
    UNION
    SELECT other_id, origin FROM reached JOIN links USING (vec_id)
)
SELECT
    vec_id,
    coalesce(any_value(degree), 0) AS n_links,
    min(origin) AS component_id,
    min(origin) = vec_id AS kept
FROM reached LEFT JOIN (SELECT vec_id, count(*) AS degree FROM links GROUP BY vec_id) USING (vec_id)
GROUP BY vec_id
