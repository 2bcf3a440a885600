"""Find near-duplicate embeddings with p-stable LSH and verify them by exact cosine similarity.

Each row is replicated into many hash tables, so the tables hold compact sketches instead of
vectors. A full vector is shuffled only to the buckets where its sketch matched new candidates; most
vectors have no such bucket.

A dense cluster of near-duplicates would be compared pairwise in every table. However, vectors
within half the threshold angle of a common centroid are guaranteed to match each other. Links
inside such a clique are derived from its size, and members are compared only with outside vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast.frames import to_select_exprs
from slotcast.llm import sign_sketch
from slotcast.llm.buckets import TileBatch, compare_in_buckets
from slotcast.llm.components import STAR_SCHEMA, connected_components, stars
from slotcast.llm.stable_hashing import PStableLsh
from slotcast.llm.tasks import Columns, flatten, unflatten, with_computed_columns
from slotcast.operators.lookups import look_up, identity_key_map
from slotcast.sources.scratch import materialize

# Sample size for finding dense clusters and typical distances. It affects run time, not recall.
CLUSTER_SAMPLE_ROWS = 2048
_MIN_CLUSTER_ROWS = 4
_NO_CLIQUE = -1
# Share of the false-negative budget (1 - recall) given to sketches; the hash tables get the rest.
_SKETCH_MISS_FRACTION = 0.01

_IS_VALID_VECTOR_SQL = (
    "forall(vector, x -> abs(x) < double('Infinity')) AND exists(vector, x -> x != 0)"
)
# 128-bit digest of a valid vector, used as the key for joining results back to the input rows.
_DIGEST_EXPRS = {"high": "xxhash64(0, vector)", "low": "xxhash64(1, vector)"}


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.9,
    recall: float = 0.999,
    hashing: PStableLsh | None = None,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each ``embedding``.

    Two rows are linked if they are a candidate pair and their double-precision cosine similarity is
    at least ``min_cosine``. ``recall`` is the probability of finding a pair at exactly that
    threshold, regardless of input size; it is higher for more similar pairs. ``hashing`` overrides
    the LSH configuration derived from ``recall``. ``n_links`` is the number of other rows linked
    directly. ``component_id`` is the minimum ``vec_id`` in the row's connected component, and
    ``kept`` is true when that is the row's own ``vec_id``.

    Vectors that are null, empty, all zero, or contain a null or non-finite value are never linked,
    nor are vectors of different dimensions. Identical vectors are always linked and are
    deduplicated before the search. Duplicate rows are all retained and linked to each other, but
    sharing a ``vec_id`` does not create a link. A null ``vec_id`` is never the minimum, and is kept
    only if every id in its component is null. Extra columns are ignored, and empty input produces
    no rows.
    """
    if not (0 < min_cosine <= 1 and 0 < recall < 1):
        raise ValueError("min_cosine must lie in (0, 1] and recall in (0, 1)")
    rows = embeddings.select("vec_id", F.col("embedding").alias("vector"))
    valid_rows = rows.where(_IS_VALID_VECTOR_SQL)
    sketch_miss_rate = _SKETCH_MISS_FRACTION * (1 - recall)
    centroids, unlinked_cosines = _profile_sample(valid_rows, min_cosine)
    if not hashing:
        table_recall = recall + sketch_miss_rate
        hashing = PStableLsh.for_recall(
            rows.count(), min_cosine, table_recall, unlinked_cosines
        )
    search = _NearDuplicateSearch(
        hashing,
        min_cosine,
        sign_sketch.hamming_threshold(min_cosine, sketch_miss_rate),
        centroids,
    )

    distinct_vectors = valid_rows.groupBy("vector").agg(
        F.expr("min(vec_id) AS label"), F.expr("count(*) AS n")
    )
    nodes = distinct_vectors.withColumn("node", F.monotonically_increasing_id())
    hashed_nodes = materialize(search.place(nodes), "vectors")
    members = search.stars(hashed_nodes).unionByName(_build_clique_stars(hashed_nodes))
    components = connected_components(members, F.sum("n_partners").alias("n_partners"))
    digests = hashed_nodes.selectExpr(
        "node", "label", "n", *to_select_exprs(_DIGEST_EXPRS)
    )
    links_by_digest = digests.join(components, "node", "left").select(
        *_DIGEST_EXPRS,
        F.expr("n - 1 + coalesce(n_partners, 0)").alias("n_links"),
        F.coalesce("smallest", "label").alias("smallest"),
    )
    keyed_rows = rows.withColumn(
        "vector", F.expr(f"if({_IS_VALID_VECTOR_SQL}, vector, NULL)")
    )
    keyed_rows = materialize(
        keyed_rows.selectExpr("vec_id", *to_select_exprs(_DIGEST_EXPRS)), "digests"
    )
    joined = look_up(
        keyed_rows,
        links_by_digest.where("n_links > 0"),
        identity_key_map(*_DIGEST_EXPRS),
        "vec_id",
    )
    component_id = F.coalesce("smallest", "vec_id")
    return joined.select(
        "vec_id",
        F.zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


@dataclass(frozen=True)
class _NearDuplicateSearch:
    """Search stages over distinct vectors, where each ``node`` represents ``n`` input rows."""

    hashing: PStableLsh
    min_cosine: float
    max_bits: int
    centres: Sequence[np.ndarray]

    def place(self, nodes: DataFrame) -> DataFrame:
        """Add each vector's ``buckets`` (one per table), ``sketch`` and nullable ``clique``."""
        schema = "buckets array<bigint>, sketch binary, clique int"
        return with_computed_columns(nodes, F.col("vector"), self._place, schema)

    def stars(self, hashed_nodes: DataFrame) -> DataFrame:
        """Return stars for the links not covered by a clique, with each node's linked row count."""
        candidates = hashed_nodes.drop("buckets", "sketch").join(
            self.meetings(hashed_nodes), "node"
        )
        entries = (
            materialize(candidates, "wanted")
            .select("*", F.inline("meetings"))
            .drop("meetings")
        )
        schema = f"{STAR_SCHEMA}, label bigint, n_partners bigint"
        return compare_in_buckets(entries, self._verify, schema, F.col("clique"))

    def meetings(self, hashed_nodes: DataFrame) -> DataFrame:
        """Return each candidate ``node`` with ``meetings``, the buckets to verify it in.

        If a node has the same candidate set in several tables, only the first is listed. The first
        table in which a pair collides is always retained, because no earlier candidate set contains
        the other node.
        """
        exploded_buckets = F.posexplode("buckets").alias("table", "bucket")
        entries = hashed_nodes.select("node", "sketch", "clique", exploded_buckets)
        schema = "node bigint, partners bigint, table int, bucket bigint"
        candidates = compare_in_buckets(entries, self._screen, schema, F.col("clique"))
        first_bucket = F.min(F.struct("table", "bucket")).alias("meeting")
        deduplicated = candidates.groupBy("node", "partners").agg(first_bucket)
        return deduplicated.groupBy("node").agg(
            F.collect_set("meeting").alias("meetings")
        )

    def _place(self, vectors: pa.Array) -> Columns:
        buckets = np.empty((len(vectors), self.hashing.n_tables), np.int64)
        sketches = np.empty((len(vectors), sign_sketch.SKETCH_WORDS), np.uint64)
        cliques = np.full(len(vectors), _NO_CLIQUE, np.int32)
        # Cosine of half the threshold angle, plus an epsilon so rounding cannot add false members.
        min_centroid_cosine = math.sqrt((1 + self.min_cosine) / 2) + 1e-9
        for rows, unit_vectors in _unit_vectors_by_dimension(vectors):
            buckets[rows], sketches[rows] = self.hashing.buckets(
                unit_vectors
            ), sign_sketch.compute_sketches(unit_vectors)
            for clique_id, centroid in enumerate(self.centres):
                if len(centroid) == unit_vectors.shape[1]:
                    cliques[rows[unit_vectors @ centroid >= min_centroid_cosine]] = (
                        clique_id
                    )
        bucket_lists = pa.FixedSizeListArray.from_arrays(
            buckets.ravel(), self.hashing.n_tables
        )
        packed_sketches = unflatten(
            sketches.ravel(), np.arange(len(vectors) + 1) * sign_sketch.SKETCH_WORDS
        )
        return [
            bucket_lists,
            packed_sketches,
            pa.array(cliques, mask=cliques == _NO_CLIQUE),
        ]

    def _screen(self, tiles: TileBatch) -> Iterator[Columns]:
        """Yield the rows with a sketch match in their tile, each with a hash of all its matches."""
        words, _ = flatten(tiles.rows["sketch"], "u8")
        sketches_by_word = words.reshape(-1, sign_sketch.SKETCH_WORDS).T.copy()
        cliques = tiles.rows["clique"].fill_null(_NO_CLIQUE).to_numpy()
        # Offset ids by 1: only 0 hashes to 0, which would contribute nothing to the sum.
        node_hashes = pd.util.hash_array(tiles.rows["node"].to_numpy() + 1).view(
            np.int64
        )
        candidate_set_hashes = np.zeros(len(node_hashes), np.int64)
        for left, right in tiles.pairs():
            is_close = (
                sign_sketch.hamming_distances(sketches_by_word, left, right)
                <= self.max_bits
            )
            left, right = _filter_cross_clique_pairs(
                cliques, left[is_close], right[is_close]
            )
            np.add.at(candidate_set_hashes, left, node_hashes[right])
            np.add.at(candidate_set_hashes, right, node_hashes[left])
        rows = tiles.rows.filter(candidate_set_hashes != 0)
        yield [
            rows["node"],
            candidate_set_hashes[candidate_set_hashes != 0],
            rows["table"],
            rows["bucket"],
        ]

    def _verify(self, tiles: TileBatch) -> Iterator[Columns]:
        nodes, tables, n_rows = (
            tiles.rows[name].to_numpy() for name in ("node", "table", "n")
        )
        cliques = tiles.rows["clique"].fill_null(_NO_CLIQUE).to_numpy()
        tile_results = []
        for tile, n_left, right_start in tiles.each():
            matrix = _to_scaled_matrix(tiles.rows["vector"][tile])
            similar_pairs = _filter_cross_clique_pairs(
                cliques[tile], *self._close_pairs(matrix, n_left, right_start)
            )
            left, right = self._not_met_before(
                matrix, *similar_pairs, tables[tile.start]
            )
            if len(left):
                member_indices, roots = stars(nodes[tile], left, right)
                src = np.concatenate([left, right])
                dst = np.concatenate([right, left])
                n_partners = np.bincount(src, n_rows[tile][dst]).astype(np.int64)
                tile_results.append(
                    (member_indices + tile.start, roots, n_partners[member_indices])
                )
        if tile_results:
            member_indices, roots, n_partners = map(np.concatenate, zip(*tile_results))
            yield [
                nodes[member_indices],
                roots,
                tiles.rows["label"].take(member_indices),
                n_partners,
            ]

    def _close_pairs(
        self, matrix: np.ndarray, n_left: int, right_start: int
    ) -> tuple[np.ndarray, np.ndarray]:
        squared_norms = np.square(matrix).sum(axis=1)
        cosines = matrix[:n_left] @ matrix[right_start:].T
        cosines /= np.sqrt(
            np.outer(squared_norms[:n_left], squared_norms[right_start:])
        )
        left, right = np.nonzero(np.triu(cosines >= self.min_cosine, 1 - right_start))
        return left, right + right_start

    def _not_met_before(
        self, matrix: np.ndarray, left: np.ndarray, right: np.ndarray, table: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Drop pairs that already collided in an earlier hash table.

        Each link is then counted once, without materializing an edge list to deduplicate.
        """
        if not len(left):
            return left, right
        is_paired = np.zeros(len(matrix), bool)
        is_paired[left] = is_paired[right] = True
        earlier_buckets = np.zeros((table, len(matrix)), np.int64)
        earlier_buckets[:, is_paired] = self.hashing.buckets(
            _l2_normalise(matrix[is_paired])
        )[:, :table].T
        for buckets in earlier_buckets:
            buckets_differ = buckets[left] != buckets[right]
            left = left[buckets_differ]
            right = right[buckets_differ]
        return left, right


def _filter_cross_clique_pairs(
    cliques: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop pairs within the same clique, whose links are already counted."""
    is_cross_clique = (cliques[left] != cliques[right]) | (cliques[left] == _NO_CLIQUE)
    return left[is_cross_clique], right[is_cross_clique]


def _profile_sample(
    rows: DataFrame, min_cosine: float
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return a bounded sample's unit cluster centroids (largest last) and unlinked pair cosines."""
    sample = (
        rows.orderBy(F.xxhash64("vec_id", "vector"))
        .limit(CLUSTER_SAMPLE_ROWS)
        .toArrow()
    )
    centroids, unlinked_cosines = [], np.empty(0)
    for _, unit_vectors in _unit_vectors_by_dimension(
        sample["vector"].combine_chunks()
    ):
        cosines = unit_vectors @ unit_vectors.T
        adjacency = cosines >= min_cosine
        unlinked_cosines = np.append(unlinked_cosines, cosines[np.triu(~adjacency, 1)])
        while (cluster_sizes := adjacency.sum(axis=1)).max() >= _MIN_CLUSTER_ROWS:
            cluster = np.flatnonzero(adjacency[cluster_sizes.argmax()])
            centroids.insert(0, _l2_normalise(unit_vectors[cluster].sum(axis=0)))
            adjacency[:, cluster] = False
    return centroids, unlinked_cosines


def _build_clique_stars(hashed_nodes: DataFrame) -> DataFrame:
    """Build one star per clique. The broadcast is safe: there are fewer cliques than sample rows."""
    members = hashed_nodes.where("clique IS NOT NULL")
    cliques = members.groupBy("clique").agg(
        F.min("node").alias("root"), F.sum("n").alias("size")
    )
    joined = members.join(F.broadcast(cliques), "clique")
    return joined.selectExpr("node", "root", "label", "size - n AS n_partners")


def _unit_vectors_by_dimension(
    vectors: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and unit vectors for each distinct vector dimension."""
    dimensions = vectors.value_lengths().to_numpy()
    for dimension in np.unique(dimensions):
        rows = np.flatnonzero(dimensions == dimension)
        yield rows, _l2_normalise(_to_scaled_matrix(vectors.take(rows)))


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack equal-length vectors as doubles, scaling each by a power of two to avoid overflow."""
    matrix = vectors.flatten().to_numpy().astype(float).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)
