WITH signs AS (
    SELECT vec_id, array_to_string([CASE WHEN part > 0 THEN '1' ELSE '0' END FOR part IN embedding], '')::BIT AS code
    FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(part), false) FOR part IN embedding])
        AND list_bool_or([part != 0 FOR part IN embedding])
),
distances AS (
    SELECT asked.vec_id AS query_id, signs.vec_id, bit_count(xor(asked.code, signs.code))::BIGINT AS distance
    FROM signs asked, signs
    WHERE asked.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY distance, vec_id))::INT AS rank, vec_id, distance
FROM distances
QUALIFY rank <= 10
