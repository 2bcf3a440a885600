"""Check that the README example runs as written."""

from __future__ import annotations

import re
from pathlib import Path

from slotcast.queries.data import read_train_and_test
from slotcast.queries.streams_sql import SERVED_FEATURES
from tests.compare import assert_same_rows, run_sql


def test_operator_example_matches_reference_sql(spark, awkward_dir):
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    (example,) = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    namespace = dict(zip(("train", "test"), read_train_and_test(spark, awkward_dir)))
    exec(example, namespace)
    expected = run_sql(SERVED_FEATURES, awkward_dir)
    assert_same_rows(namespace["features"].select(*expected.column_names), expected)
