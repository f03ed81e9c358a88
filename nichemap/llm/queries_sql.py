"""DuckDB reference SQL that computes the expected results of corpus queries for the tests."""

WORDS_AFTER_DEDUPLICATION = r"""
    WITH split AS (
        SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
    ), placed AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
    ), windows AS (
        SELECT *, count(*) OVER ahead = 13 AS is_whole, string_agg(word, ' ') OVER ahead AS phrase
        FROM placed
        WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
    ), judged AS (
        SELECT *, is_whole AND doc_id > min(doc_id) OVER (PARTITION BY phrase) AS is_repeat FROM windows
    ), marked AS (
        SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed
        FROM judged
    )
    SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
        sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
    FROM documents LEFT JOIN marked USING (doc_id)
    GROUP BY doc_id
"""

_ASSIGN_CLUSTERS_CTE = """
    nearest_{n} AS MATERIALIZED (
        SELECT vec_id, cluster, sum((x - c) * (x - c))::BIGINT AS distance
        FROM coordinates JOIN centroids_{n} USING (axis)
        GROUP BY vec_id, cluster
        QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
    )"""
_UPDATE_CENTROIDS_CTE = """
    centroids_{next} AS MATERIALIZED (
        SELECT cluster, axis, coalesce((total - (total % size + size) % size) // size, c)::BIGINT AS c
        FROM centroids_{n} LEFT JOIN (
            SELECT cluster, axis, sum(x) AS total, count(*) AS size
            FROM coordinates JOIN nearest_{n} USING (vec_id) GROUP BY ALL
        ) USING (cluster, axis)
    )"""

CLUSTERS_AFTER_THREE_PASSES = f"""
    WITH usable AS (
        SELECT vec_id, embedding, row_number() OVER (ORDER BY sha256('1:' || vec_id))::INTEGER - 1 AS place
        FROM embeddings WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
    ), coordinates AS MATERIALIZED (
        SELECT vec_id, place, generate_subscripts(embedding, 1) AS axis,
            floor(64 * unnest(embedding)::DOUBLE)::BIGINT AS x
        FROM usable
    ), centroids_0 AS (
        SELECT place AS cluster, axis, x AS c FROM coordinates WHERE place < 16
    ), {",".join(f"{_ASSIGN_CLUSTERS_CTE},{_UPDATE_CENTROIDS_CTE}".format(n=n, next=n + 1) for n in range(3))}, {_ASSIGN_CLUSTERS_CTE.format(n=3)}
    SELECT vec_id, cluster, distance, (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
        (sum(distance) OVER ())::BIGINT AS inertia, centroid_sha256
    FROM nearest_3 JOIN (
        SELECT cluster, sha256(string_agg(c, ',' ORDER BY axis)) AS centroid_sha256 FROM centroids_3 GROUP BY cluster
    ) USING (cluster)
"""
