"""Test the input schema of the binning tasks and the bins they assign, using synthetic rows."""

from __future__ import annotations

from unittest.mock import patch

import numpy as np
import pytest

from slotcast.models.boosting import TrainingData


def test_float_features_are_binned_from_one_array_without_upcasting(spark):
    exprs = [f"float(hash(id, '{name}')) AS {name}" for name in ("a", "b", "target")]
    matrix = spark.range(100).selectExpr("id AS row_id", *exprs)
    df_class = type(matrix)
    with patch.object(
        df_class, "mapInArrow", autospec=True, side_effect=df_class.mapInArrow
    ) as map_spy:
        TrainingData.of(matrix, ["a", "b"]).binned(16)
    dtypes = [dtype for _, dtype in map_spy.call_args.args[0].dtypes]
    assert dtypes == ["int", "int", "bigint", "boolean", "double", "array<float>"]


@pytest.mark.parametrize("max_bins", [96, 256, 400])
@pytest.mark.parametrize("other_type", ["float", "int"])
def test_adjacent_floats_get_same_bins_as_doubles(spark, max_bins, other_type):
    exprs = [
        "float(1 + id * pow(2, -23)) AS a",
        f"{other_type}(16777000 + id) AS b",
        "7F AS c",
    ]
    matrix = spark.range(600).selectExpr("id AS row_id", *exprs, "double(id) AS target")
    binned = TrainingData.of(matrix, list("abc")).binned(max_bins)
    (block,), pandas_df = binned.by_number.values().collect(), matrix.toPandas()
    for feature_index, (name, edges) in enumerate(
        zip("abc", binned.edges, strict=True)
    ):
        expected = np.searchsorted(edges, pandas_df[name].astype(float))
        np.testing.assert_array_equal(
            block.columns(len(pandas_df))(feature_index), expected
        )


def test_binning_raises_on_null_feature(spark):
    exprs = ["float(nullif(id, 7)) AS a", "float(id) AS b", "double(id) AS target"]
    training_data = TrainingData.of(
        spark.range(20).selectExpr("id AS row_id", *exprs), ["a", "b"]
    )
    with pytest.raises(Exception, match="finite number"):
        training_data.binned(96).by_number.count()
