"""Check the size of the Java methods that Spark generates for the widest feature matrix."""

from __future__ import annotations

from unittest.mock import patch

from slotcast.frames import row_digest
from slotcast.models.boosting import TrainingData
from slotcast.operators.splits import Holdout
from slotcast.plans.features import TEMPORAL_FEATURES, build_temporal_matrix
from slotcast.sources.tables import read_table

# The JVM never JIT-compiles methods above this size, however often they run.
MAX_COMPILED_METHOD_BYTES = 8000


def test_temporal_matrix_codegen_stays_within_jit_limit(spark, sample_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    # Mimic a large table, where only the per-cell lookups exceed the broadcast threshold.
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "30k")
    train_df = read_table(session, sample_dir, "demand_train")
    matrix = build_temporal_matrix(train_df, None, Holdout.of(train_df))
    codegen = matrix._jdf.queryExecution().debug().codegenToSeq()
    method_sizes = [
        codegen.apply(index)._3().maxMethodCodeSize() for index in range(codegen.size())
    ]
    assert 0 < min(method_sizes) and max(method_sizes) <= MAX_COMPILED_METHOD_BYTES


def test_wide_row_digest_generates_small_methods(spark, folder):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    column_exprs = [
        f"float(hash(id, '{name}')) AS {name}"
        for name in (*TEMPORAL_FEATURES, "target")
    ]
    folder.write_table(spark.range(50).selectExpr("id AS row_id", *column_exprs))
    matrix = session.read.parquet(folder.path)
    df_class = type(matrix)
    with patch.object(
        df_class, "first", autospec=True, side_effect=df_class.first
    ) as first_spy:
        holdout_df = matrix.filter("row_id < 10")
        data = TrainingData.of(
            matrix.filter("row_id >= 10"), TEMPORAL_FEATURES, holdout_df
        )
    assert data.digest == data.frame.agg(row_digest(data.frame.columns)).first()[0]
    codegen = first_spy.call_args.args[0]._jdf.queryExecution().debug().codegenToSeq()
    stages = [codegen.apply(index) for index in range(codegen.size())]
    method_sizes = [
        stage._3().maxMethodCodeSize() for stage in stages if "XXH64" in stage._2()
    ]
    assert 0 < max(method_sizes) < MAX_COMPILED_METHOD_BYTES / 4
