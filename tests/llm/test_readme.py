"""Tests that the code examples in the package README run as written."""

from __future__ import annotations

import re
from pathlib import Path

from slotcast import llm
from tests.llm.made_up import documents, embeddings, generate_text

README = Path(llm.__file__).with_name("README.md").read_text(encoding="utf-8")
EXAMPLES = re.findall(r"```python\n(.*?)```", README, re.DOTALL)


def test_pipeline_example_runs(spark, folder):
    namespace = {
        "documents": documents(spark, [generate_text(90, 0)] * 2 + ["short"]),
        "folder": folder,
    }
    exec(EXAMPLES[0], namespace)
    (sequence,) = namespace["sequences"].collect()
    assert sequence.doc_ids == [0] and namespace["mask"].true_count == sum(
        sequence.lengths
    )


def test_search_example_runs(spark):
    documents_df = documents(spark, ["red fox", "hen"])
    vectors = [(1, [0.5] * 4), (2, [0.25] * 4)]
    items_df = documents_df.withColumnRenamed("doc_id", "item_id")
    namespace = {
        "documents": documents_df,
        "items": items_df,
        "embeddings": embeddings(spark, vectors),
    }
    exec(EXAMPLES[1], namespace)
    assert [
        namespace[name].count() for name in ("matches", "neighbours", "approximate")
    ] == [2, 2, 2]
