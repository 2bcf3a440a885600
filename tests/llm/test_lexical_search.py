"""Tests for shared query evaluation and the lexical index against brute-force BM25 scoring."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from slotcast.llm import queries, queries_sql
from slotcast.llm.lexical_search import Bm25, LexicalIndex
from slotcast.llm.query_sharing import SharingGraph
from tests.compare import assert_same_rows, get_executed_plan
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    generate_text,
    run_corpus_sql,
    with_conflicting_columns,
)

TERM_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def count_terms(text: str | None) -> Counter:
    return Counter(term.encode().lower() for term in TERM_PATTERN.findall(text or ""))


def brute_force_bm25(rows, items, k: int, k1: int = 12, b: int = 25) -> list[tuple]:
    corpus = [
        (id_, terms)
        for id_, text in rows
        if id_ is not None and (terms := count_terms(text))
    ]
    n_docs = len(corpus)
    total_terms = sum(terms.total() for _, terms in corpus)
    doc_freq = Counter(term for _, terms in corpus for term in terms)
    query_terms = defaultdict(Counter)
    for item_id, text in set(items):
        query_terms[item_id] += count_terms(text)
    query_terms.pop(None, None)

    def score(query: Counter, tf: Counter) -> int:
        length_norm = 100 - b + b * tf.total() * n_docs // total_terms
        return sum(
            query[term]
            * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freq[term] + 1)))
            * (10**9 * tf[term] // (1000 * tf[term] + k1 * length_norm))
            for term in query.keys() & tf.keys()
        )

    matches = []
    for item_id, query in query_terms.items():
        top_k = sorted((-score(query, terms), doc_id) for doc_id, terms in corpus)[:k]
        matches += [
            (item_id, rank, doc, -neg_score)
            for rank, (neg_score, doc) in enumerate(top_k, 1)
            if neg_score
        ]
    return sorted(matches)


def table(spark, rows, id_column="doc_id"):
    df = documents(spark, [text for _, text in rows], [id_ for id_, _ in rows])
    return with_conflicting_columns(df.withColumnRenamed("doc_id", id_column))


@given(
    st.lists(
        st.dictionaries(st.integers(0, 7), st.integers(1, 2)), min_size=1, max_size=12
    )
)
def test_sharing_graph_preserves_query_term_counts(query_terms):
    # Term t occurs only in document t, so each score equals that term's count in the query.
    ones = np.ones(8, int)
    scores = SharingGraph.mine(query_terms).evaluate(ones, np.arange(8), ones, 8)
    assert scores.tolist() == [
        [query.get(term, 0) for term in range(8)] for query in query_terms
    ]


def test_shared_term_sets_are_summed_once_and_nested():
    query_terms = [[0, 1, 2, 3, 4], [0, 1, 2, 3, 5], [0, 1, 6], [0, 1, 6]]
    graph = SharingGraph.mine([Counter(terms) for terms in query_terms])
    assert sorted(graph.term_edges[:, 1]) == list(range(7))
    assert graph.query_nodes.tolist() == [3, 4, 5, 6]
    assert graph.node_edges[:2].tolist() == [[1, 0], [2, 0]]


def test_score_matches_hand_computed_value(spark):
    index = LexicalIndex.build(
        table(spark, [(1, "Red red-fox"), (2, "hen"), (3, "?!")])
    )
    # With 2 documents and 4 terms in total, the IDF weight is 693 and the length norm is 112.
    expected = [(7, 1, 1, 2 * 693 * (2 * 10**9 // (2000 + 12 * 112)))]
    assert (
        index.search(table(spark, [(7, "RED, red!")], "item_id"), 5).collect()
        == expected
    )


def test_search_across_blocks_and_groups_with_duplicates_matches_brute_force(
    large_scale,
):
    rows = [
        (600 - n, generate_text(20 + n % 50, n) if n % 3 else generate_text(40, 1))
        for n in range(450)
    ]
    items = [(n, generate_text(4 + n, n % 20)) for n in range(40)]
    index = LexicalIndex.build(
        table(large_scale, rows).repartition(3), block_documents=32
    )
    matches_df = index.search(
        table(large_scale, items, "item_id"), 7, Bm25(9, 40), group_bytes=1500
    )
    assert sorted(matches_df.collect()) == brute_force_bm25(rows, items, 7, 9, 40)
    assert not re.search("Broadcast|Cartesian", get_executed_plan(matches_df))


def test_edge_case_rows_match_brute_force(spark, odd_documents, folder):
    items = [
        *make_edge_case_rows(),
        (30, "émile ÉMILE"),
        (31, "unheardof"),
        (32, " ".join(EDGE_CASE_TEXTS[1:])),
    ]
    LexicalIndex.build(odd_documents, folder)
    matches_df = LexicalIndex(folder).search(table(spark, items, "item_id"), 20)
    assert sorted(matches_df.collect()) == brute_force_bm25(
        make_edge_case_rows(), items, 20
    )


def test_incremental_index_matches_full_build_after_failed_add(spark, folder):
    rows = [(n, generate_text(10 + n, n % 7)) for n in range(60)]
    items = [(n, generate_text(6, n)) for n in range(7)]
    index = LexicalIndex.build(table(spark, rows[:20]), folder)
    new_df = table(spark, rows[20:])
    failing_df = new_df.selectExpr(
        "doc_id", "if(doc_id = 59, raise_error('lost'), text) AS text"
    )
    with pytest.raises(Exception, match="lost"):
        index.add(failing_df, 1)
    matches_df = (
        index.add(new_df, 1).add(new_df, 1).search(table(spark, items, "item_id"), 30)
    )
    assert sorted(matches_df.collect()) == brute_force_bm25(rows, items, 30)


def test_term_in_every_document_returns_no_matches(spark):
    index = LexicalIndex.build(table(spark, [(n, "the") for n in range(600)]))
    assert index.search(table(spark, [(1, "the")], "item_id"), 5).collect() == []


def test_empty_items_or_documents_return_no_matches(spark):
    for rows, items in [
        ([], [(1, "word")]),
        ([(1, "word")], []),
        ([(1, "word")], [(1, None)]),
    ]:
        index = LexicalIndex.build(table(spark, rows))
        assert index.search(table(spark, items, "item_id"), 5).collect() == []


def test_sample_corpus_matches_reference_sql(spark, corpus_dir):
    expected = run_corpus_sql(queries_sql.TOP_BM25_MATCHES_SQL, corpus_dir)
    assert_same_rows(queries.benchmark_matches(spark, corpus_dir), expected)
