"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, data_dir) and reads only ``docs``. Filter stages return the retained
rows unchanged, projected to `DOCUMENT_COLUMNS`. All of them accept an empty table.

    python corpus_pipeline.py --data tables/ --out corpus/
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.errors import DataCheckError
from slotcast.frames import repartition_to_cores
from slotcast.llm import quality_rules, simhash
from slotcast.llm.language_id import LETTER_PATTERN, LanguageModel
from slotcast.llm.queries import (
    build_packing_plan,
    training_sequences,
    write_training_shards,
)
from slotcast.session import build_session
from slotcast.sources.folders import Folder
from slotcast.sources.inputs import fingerprint
from slotcast.sources.scratch import materialize
from slotcast.sources.tables import get_table_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_prose(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Filter out texts that are too short, repetitive or incompressible, including null and empty.

    Compression thresholds are fitted per script on ``docs`` and applied to the full text,
    regardless of length. Duplicate rows and nulls in other columns do not affect the result.
    """
    rules = quality_rules.QualityRules().fitted_to(docs)
    return (
        quality_rules.apply_quality_rules(docs, rules)
        .filter("kept")
        .select(*DOCUMENT_COLUMNS)
    )


def keep_known_languages(
    spark: SparkSession,
    docs: DataFrame,
    data_dir: str,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Fit a language model on the labels in ``docs`` and drop texts mostly in no known language.

    The full text is classified, whether or not its ``lang`` is set. Gibberish, unseen scripts and
    texts without letters are dropped, as are texts outside ``languages``, if specified. If no row
    has a ``lang``, there is no training data, and every text containing a letter is retained.
    Duplicate rows are retained or dropped together.
    """
    model = LanguageModel.fit(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(LETTER_PATTERN)).select(
            *DOCUMENT_COLUMNS
        )
    return model.keep(docs, languages).select(*DOCUMENT_COLUMNS)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate, keeping the row with the smallest ``doc_id`` in each near-duplicate group.

    Identical rows also count as duplicates, and texts without words, including null, form one
    group. Fingerprints cover the full text, regardless of length.
    """
    return simhash.drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Assign every chunk of every row to a sequence, including duplicate rows.

    A null or empty text contributes only its end token, and a long text is split into as many
    chunks as needed. Chunks of equal length are assigned in ``doc_id`` order.
    """
    return build_packing_plan(docs)


STAGES = [
    ("quality_rules", keep_prose),
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each intermediate result as Parquet."""
    docs = _documents(spark, data_dir)
    *filters, (_, final_stage) = STAGES
    for name, stage in filters:
        docs = materialize(stage(spark, docs, data_dir), name)
    return final_stage(spark, docs, data_dir)


def write_corpus(data_dir: str, out: Folder) -> dict[str, int]:
    """Write each filter's output to ``out``, then the packed ``sequences`` and their ``shards``.

    Each step is published atomically and skipped if its output exists, so an interrupted run
    resumes after the last completed stage. Raises `DataCheckError` if ``out`` was started with
    different input documents. Returns the row count of each table.
    """
    input_fingerprint = fingerprint(out.spark, get_table_path(data_dir, "documents"))
    input_dir = (out / "input").publish(
        lambda dest: dest.write_json("documents.json", input_fingerprint)
    )
    if input_dir.read_json("documents.json") != input_fingerprint:
        raise DataCheckError(f"{out.path} was started with other documents")

    def publish_stage(
        name: str, stage: Callable[..., DataFrame], docs: DataFrame
    ) -> DataFrame:
        table = (out / name).publish(
            lambda dest: dest.write_table(stage(out.spark, docs, data_dir))
        )
        return table.read_table()

    docs, row_counts = _documents(out.spark, data_dir), {}
    for name, stage in [*STAGES[:-1], ("sequences", _build_training_sequences)]:
        docs = publish_stage(name, stage, docs)
        row_counts[name] = docs.count()
    (out / "shards").publish(lambda dest: write_training_shards(docs, dest))
    return row_counts


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a text corpus."
    )
    parser.add_argument(
        "--data", required=True, help="the folder with documents.parquet"
    )
    parser.add_argument(
        "--out", required=True, help="a new folder, or that of a stopped run"
    )
    options = parser.parse_args(argv)
    for name, n_rows in write_corpus(
        options.data, Folder(build_session(), options.out)
    ).items():
        print(f"{name}: {n_rows} rows")


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_to_cores(
        spark.read.parquet(get_table_path(data_dir, "documents")), "doc_id"
    )


def _build_training_sequences(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    return training_sequences(docs)


if __name__ == "__main__":
    main()
