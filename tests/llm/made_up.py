"""Synthetic texts and tables for the tests. None of the text is real language."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.frames import create_small_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

SYLLABLES = {
    "north": "th er ing wh ea nd st ble ou ly sh at ed on".split(),
    "south": "ción ll ar os ñ que do ja mi ra ez ta ue bo".split(),
    "east": "sch ung ei ö ach tz keit ver pf ü ge zu lich ß".split(),
    "west": "é eau oi ç aux è ê ier vi pa ment eux ai elle".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "12 345 6.7",
    "it's They'LL  go\n\n\n  now \t",
    "a\x00b \x1c c\x85 d\xa0 e  　\n f  g   h​ i",
    "Émile ÉMILE İ ß 漢字 かな 👩‍👩‍👧 é ▁ �",
    "<|endoftext|> <unk> <s> ###|&&",
    "!" * 3000,
]

# Column names used by the operators themselves, for testing name collisions.
CONFLICTING_COLUMNS = (
    "row rank score kept ids node root label entry item offset shard slot part text_hash ratio"
    " lang_pred n_tokens n_words fingerprint component_id identity position vector run length"
).split()


def generate_text(n_words: int, seed: int, language: str = "north") -> str:
    """Generate sentences from a fixed per-language vocabulary with skewed word frequencies."""
    vocabulary = np.random.default_rng(0).choice(
        [*SYLLABLES[language], "", "", ""], (4000, 4)
    )
    rng = np.random.default_rng(seed)
    words = vocabulary[(len(vocabulary) * rng.random(n_words) ** 3).astype(int)]
    separators = rng.choice(
        [" ", ", ", ". ", ".\n"], n_words, p=[0.85, 0.07, 0.06, 0.02]
    )
    return "".join(
        ("".join(word) or "a") + sep for word, sep in zip(words, separators)
    ).strip()


def translate_alphabet(text: str, first_letter: str) -> str:
    """Map a-z to the 26 consecutive code points starting at ``first_letter``."""
    return text.translate({ord("a") + n: ord(first_letter) + n for n in range(26)})


def documents(spark: SparkSession, texts, doc_ids=None, languages=None) -> DataFrame:
    doc_ids = range(len(texts)) if doc_ids is None else doc_ids
    languages = languages or ["north"] * len(texts)
    rows = [
        (doc_id, text, language, "made up", None if text is None else len(text))
        for doc_id, text, language in zip(doc_ids, texts, languages, strict=True)
    ]
    return create_small_df(spark, rows, DOCUMENT_SCHEMA)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return (id, text) edge cases.

    Covers unusual and very long texts, duplicate rows, and duplicate, null and extreme ids.
    """
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (20, generate_text(60_000, 1)),
        *[(21, generate_text(80, 2))] * 3,
        (22, generate_text(90, 3)),
        (22, generate_text(90, 4)),
        (None, generate_text(70, 5)),
        (None, generate_text(70, 6)),
        (-(2**63), generate_text(60, 7)),
        (2**63 - 1, generate_text(60, 8)),
    ]


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build documents from `make_edge_case_rows`, adding null metadata and conflicting columns."""
    doc_ids, texts = zip(*make_edge_case_rows())
    languages = [None if index % 3 else "north" for index in range(len(texts))]
    df = documents(spark, texts, doc_ids, languages)
    return with_conflicting_columns(df.withColumn("source", F.lit(None).cast("string")))


def embeddings(spark: SparkSession, rows) -> DataFrame:
    return create_small_df(spark, rows, "vec_id bigint, embedding array<double>")


def make_edge_case_vectors() -> list[tuple[int | None, list | None]]:
    """Return (id, vector) edge cases.

    Covers invalid, empty, high-dimensional and large-magnitude vectors, duplicate rows, and
    duplicate, null and extreme ids.
    """
    return [
        *enumerate(
            [None, [0.1, None], [math.nan, 0.1], [math.inf], [], [0.0, -0.0, 0.0]]
        ),
        (10, [-0.001, 0.5, 0.25]),
        *[(11, [0.3, -0.2, 0.1])] * 2,
        (12, [0.3, -0.2, 0.1]),
        (12, [0.2, 0.7]),
        (13, [0.01] * 1001),
        (14, [600_000.01, 0.0, -0.3]),
        (None, [1.0, 1.0, 1.0]),
        (-(2**63), [0.3, -0.2, 0.1]),
        (2**63 - 1, [-0.4, -0.4, -0.4]),
    ]


def quantize_vectors(rows, scale: float) -> list[tuple[int | None, list[int]]]:
    """Scale and floor each vector, dropping null vectors and any with null or non-finite values."""
    return [
        (id_, [math.floor(scale * x) for x in vector])
        for id_, vector in rows
        if vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    ]


def run_corpus_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against all Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    names = [
        name for name in [*CONFLICTING_COLUMNS, "dotted.name"] if name not in df.columns
    ]
    return df.withColumns(dict.fromkeys(names, F.lit("mine")))


def counted(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns).collect()))
