"""Table and tokenizer fixtures shared by the corpus tests."""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path

import pandas as pd
import pytest
import tokenizers
from pyspark.sql import DataFrame

from slotcast.llm.queries import END_ID, TOKENIZER_FILE
from slotcast.llm.tokens import Tokenizer, read_vocabulary
from slotcast.sources.tables import get_table_path
from tests.llm import made_up


@pytest.fixture(scope="session")
def corpus_dir(sample_dir) -> str:
    return str(Path(sample_dir).with_name("sf0.01"))


@pytest.fixture(scope="session")
def corpus(corpus_dir) -> pd.DataFrame:
    """The sample documents left-joined with their labels, indexed by ``doc_id``."""
    documents, labels = (
        pd.read_parquet(get_table_path(corpus_dir, name)).set_index("doc_id")
        for name in ("documents", "labels")
    )
    return documents.join(labels).sort_index()


@pytest.fixture(scope="session")
def odd_documents(spark) -> DataFrame:
    return made_up.make_edge_case_documents(spark)


@pytest.fixture(scope="session")
def no_documents(spark) -> DataFrame:
    return made_up.documents(spark, [])


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer(read_vocabulary(TOKENIZER_FILE), END_ID)


@pytest.fixture(scope="session")
def plain_ids(tokenizer) -> Callable[[str | None], list[int]]:
    """A reference encoder that tokenizes a whole document in one tokenizers library call."""
    reference = tokenizers.Tokenizer.from_str(tokenizer.definition)
    reference.encode_special_tokens = True
    return lambda text: [
        *reference.encode(text or "", add_special_tokens=False).ids,
        END_ID,
    ]
