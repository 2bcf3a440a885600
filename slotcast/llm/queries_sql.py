"""Brute-force DuckDB reference queries for the `slotcast.llm.queries` jobs expressible in SQL."""

from __future__ import annotations

from slotcast.queries.data_sql import with_ctes


def _quantized_vectors_sql(scale: int) -> str:
    return f"""
        SELECT vec_id, label, [floor({scale} * x::DOUBLE)::BIGINT FOR x IN embedding] AS v
        FROM (SELECT * FROM embeddings
              WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding))
    """


TOP_INNER_PRODUCTS_SQL = with_ctes(
    """
    SELECT query_id,
           (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
           vec_id, score
    FROM pairs QUALIFY rank <= 5
    """,
    vectors=_quantized_vectors_sql(256),
    pairs="""
        SELECT q.vec_id AS query_id, c.vec_id,
               coalesce(list_sum([x[1] * x[2] FOR x IN list_zip(q.v, c.v)]), 0)::BIGINT AS score
        FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0
    """,
)


def _k_means_steps(n_iterations: int) -> dict[str, str]:
    """Build the CTEs for ``n_iterations`` of k-means.

    ``nearest_<n>`` assigns each subvector to its nearest centroid in ``entries_<n>``, and the
    cluster means become the next iteration's centroids.
    """
    ctes = {}
    for iteration in range(n_iterations + 1):
        if iteration:
            ctes[f"entries_{iteration}"] = f"""
                SELECT part, entry, coalesce(means.e, old.e) AS e
                FROM entries_{iteration - 1} old LEFT JOIN (
                    SELECT part, entry, list(mean ORDER BY place) AS e
                    FROM (SELECT part, entry, place, floor(sum(x) / count(*))::BIGINT AS mean
                          FROM (SELECT part, entry, unnest(p) AS x,
                                       generate_subscripts(p, 1) AS place
                                FROM nearest_{iteration - 1})
                          GROUP BY ALL)
                    GROUP BY ALL
                ) means USING (part, entry)
            """
        ctes[f"nearest_{iteration}"] = f"""
            SELECT vec_id, label, part, p, best[2] AS entry, best[1] AS distance
            FROM (SELECT vec_id, label, part, p,
                         min([round(list_distance(p::DOUBLE[], e::DOUBLE[]) ** 2)::BIGINT, entry])
                             AS best
                  FROM parts JOIN entries_{iteration} USING (part) GROUP BY ALL)
        """
    return ctes


PRODUCT_QUANTIZATION_SQL = with_ctes(
    """
    SELECT vec_id, string_agg(printf('%02x', entry), '' ORDER BY part) AS code,
           sum(distance)::BIGINT AS error,
           (sum(sum(distance)) OVER (PARTITION BY label))::BIGINT AS label_error,
           (SELECT sha256(string_agg(array_to_string(e, ','), ',' ORDER BY part, entry))
            FROM entries_4) AS codebooks_sha256
    FROM nearest_4 GROUP BY vec_id, label
    """,
    vectors=_quantized_vectors_sql(1024),
    parts="""
        SELECT vec_id, label, part, v[1 + part * len(v) // 4 : (part + 1) * len(v) // 4] AS p
        FROM vectors, range(4) AS numbers(part)
    """,
    entries_0="""
        SELECT part, row_number() OVER (PARTITION BY part ORDER BY vec_id) - 1 AS entry, p AS e
        FROM parts QUALIFY entry < 256
    """,
    **_k_means_steps(4),
)

_TERMS_SQL = r"""unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'))"""

TOP_BM25_MATCHES_SQL = with_ctes(
    """
    SELECT item_id,
           (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank,
           doc_id, score
    FROM scores WHERE score > 0 QUALIFY rank <= 20
    """,
    postings=f"""
        SELECT doc_id, term, count(*) AS tf
        FROM (SELECT doc_id, {_TERMS_SQL} AS term FROM documents) GROUP BY ALL
    """,
    corpus="SELECT count(DISTINCT doc_id) AS n_documents, sum(tf) AS n_terms FROM postings",
    lengths="""
        SELECT doc_id, 75 + 25 * sum(tf) * n_documents // n_terms AS m
        FROM postings, corpus GROUP BY doc_id, n_documents, n_terms
    """,
    weights="""
        SELECT term, floor(1000 * ln((2 * n_documents + 2) / (2 * count(*) + 1)))::BIGINT AS w
        FROM postings, corpus GROUP BY term, n_documents
    """,
    scores=f"""
        SELECT item_id, doc_id, sum(w * (1000000000 * tf // (1000 * tf + 12 * m)))::BIGINT AS score
        FROM (SELECT item_id, {_TERMS_SQL} AS term FROM benchmark)
        JOIN postings USING (term) JOIN weights USING (term) JOIN lengths USING (doc_id)
        GROUP BY ALL
    """,
)
