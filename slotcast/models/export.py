"""Export trees in a format that Spark ML's ``GBTRegressionModel.load`` can read."""

from __future__ import annotations

import io
import json
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from slotcast.models.tree import Tree
from slotcast.sources.folders import Folder


def save_for_spark_ml(
    folder: Folder,
    trees: Sequence[Tree],
    weights: Sequence[float],
    n_features: int,
    **params: str,
) -> None:
    """Write the splits, gains, leaf values and weights. Per-node row statistics are placeholders."""

    def build_metadata(class_name: str, **extra_fields: int) -> str:
        identity = {
            "class": f"org.apache.spark.ml.regression.{class_name}",
            "uid": "boosted_trees",
        }
        param_maps = {
            "paramMap": {"impurity": "variance", **params},
            "defaultParamMap": {},
        }
        provenance = {"timestamp": 0, "sparkVersion": folder.spark.version}
        return json.dumps(identity | param_maps | provenance | extra_fields)

    model_metadata = build_metadata(
        "GBTRegressionModel", numFeatures=n_features, numTrees=len(trees)
    )
    (folder / "metadata").write_bytes("part-00000", model_metadata.encode())
    tree_ids = np.arange(len(trees), dtype=np.int32)
    nodes = [_build_node_array(tree) for tree in trees]
    tree_metadata = [build_metadata("DecisionTreeRegressionModel")] * len(trees)
    tables = {
        "treesMetadata": {
            "treeID": tree_ids,
            "metadata": tree_metadata,
            "weights": weights,
        },
        "data": {
            "treeID": tree_ids.repeat(list(map(len, nodes))),
            "nodeData": pa.concat_arrays(nodes),
        },
    }
    for name, columns in tables.items():
        buffer = io.BytesIO()
        pq.write_table(pa.table(columns), buffer)
        (folder / name).write_bytes("part-00000.parquet", buffer.getvalue())


def _build_node_array(tree: Tree) -> pa.StructArray:
    """Convert a tree to Spark ML's node schema.

    The root is node 0, and the nth split (1-based) has child nodes 2n - 1 and 2n.
    """
    internal_ids, leaf_ids = [], [0]
    for split_number, leaf in enumerate(tree.splits["leaf"].tolist(), start=1):
        internal_ids.append(leaf_ids[leaf])
        leaf_ids[leaf] = 2 * split_number - 1
        leaf_ids.append(2 * split_number)
    node_ids = np.arange(len(internal_ids) + len(leaf_ids), dtype=np.int32)

    def scatter(
        indices: list[int], values: np.ndarray, fill_value: np.number | float
    ) -> np.ndarray:
        column = np.full(len(node_ids), fill_value)
        column[indices] = values
        return column

    def to_list_array(values: np.ndarray, list_size: int) -> pa.Array:
        return pa.ListArray.from_arrays(
            np.arange(len(node_ids) + 1, dtype=np.int32) * list_size, values
        )

    sentinel = np.int32(-1)
    split_fields = {
        "featureIndex": scatter(internal_ids, tree.splits["feature"], sentinel),
        "leftCategoriesOrThreshold": to_list_array(
            scatter(internal_ids, tree.splits["threshold"], 0.0), 1
        ),
        "numCategories": np.full(len(node_ids), sentinel),
    }
    node_fields = {
        "id": node_ids,
        "prediction": scatter(leaf_ids, tree.values, 0.0),
        "impurity": np.zeros(len(node_ids)),
        "impurityStats": to_list_array(np.tile([1.0, 0.0, 0.0], len(node_ids)), 3),
        "rawCount": np.ones(len(node_ids), np.int64),
        "gain": scatter(internal_ids, tree.splits["gain"], -1.0),
        "leftChild": scatter(internal_ids, node_ids[1::2], sentinel),
        "rightChild": scatter(internal_ids, node_ids[2::2], sentinel),
        "split": pa.record_batch(split_fields).to_struct_array(),
    }
    return pa.record_batch(node_fields).to_struct_array()
