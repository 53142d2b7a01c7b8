WITH components AS (
    SELECT vec_id, unnest(embedding)::DOUBLE AS x, unnest(range(len(embedding))) AS place
    FROM embeddings
), usable AS (
    SELECT vec_id, place, floor(256 * x) AS x
    FROM components
    QUALIFY bool_and(coalesce(isfinite(components.x), false)) OVER (PARTITION BY vec_id)
), scores AS (
    SELECT query.vec_id AS query_id, other.vec_id, sum(query.x * other.x)::BIGINT AS score
    FROM usable AS query
    JOIN usable AS other USING (place)
    WHERE query.vec_id % 50 = 0 AND query.vec_id <> other.vec_id
    GROUP BY ALL
)
SELECT
    query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
    vec_id,
    score
FROM scores
QUALIFY rank <= 5
