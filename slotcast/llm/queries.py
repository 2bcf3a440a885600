"""Predefined corpus jobs over a folder of Parquet tables, each a function of (spark, data_dir).

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality),
``embeddings`` (vec_id, embedding, label), ``conversations`` (conv_id, turn, role, text) and
``benchmark`` (item_id, text). Vocabularies are loaded from the folder set in TOKENIZER_DIR.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.frames import repartition_to_cores
from slotcast.llm import (
    chat,
    embedding_dedup,
    packing,
    quality_rules,
    sharding,
    simhash,
)
from slotcast.llm.byte_bpe import ByteBpe
from slotcast.llm.language_id import LanguageModel
from slotcast.llm.lexical_search import LexicalIndex
from slotcast.llm.packed_files import PackedFiles
from slotcast.llm.quality_classifier import KnnClassifier
from slotcast.llm.token_files import TokenFiles
from slotcast.llm.tokens import Tokenizer, read_vocabulary
from slotcast.llm.vector_codes import compress
from slotcast.llm.vector_search import VectorIndex
from slotcast.operators.lookups import look_up
from slotcast.sources.folders import Folder
from slotcast.sources.scratch import materialize, create_scratch_folder
from slotcast.sources.tables import get_table_path

TOKENIZER_FILE = "byte_bpe_50k.json"
RANK_FILE = "byte_bpe_50k.tiktoken"
END_ID = 2
SEQUENCE_TOKENS = 1024
N_SHARDS = 40
MIN_QUALITY_SCORE = 0.3
QUERY_ID_STRIDE = 50
N_NEIGHBOURS = 5
N_MATCHES = 20


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text, with the assistant's spans as the loss mask."""
    return chat.render_sections(
        chat.reconstruct_messages(
            chat.turns_to_events(_read_table(spark, data_dir, "conversations"))
        )
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier on the labels of four of five folds and score every document."""
    documents = _documents(spark, data_dir)
    held_out = _in_fold(0, of=5)
    model = KnnClassifier.fit(
        documents, _read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    return model.score(documents).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the first document in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded bytes."""
    bpe = ByteBpe.from_ranks(read_vocabulary(RANK_FILE))
    return bpe.round_trip(_documents(spark, data_dir)).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identifier on three of four folds and predict every document's language."""
    documents = _documents(spark, data_dir)
    held_out = _in_fold(2, of=4)
    predictions = LanguageModel.fit(documents.filter(~held_out)).identify(documents)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def ring_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to shards with balanced row counts.

    Identical texts go to the same shard unless it reaches capacity.
    """
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    records = _read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(text) + 16).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    return sharding.assign_shards(records, N_SHARDS, key_column="text_hash").select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit quality rules to the corpus and return each document's metrics and pass/fail result."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    documents = _documents(spark, data_dir)
    evaluated_df = quality_rules.apply_quality_rules(
        documents, quality_rules.QualityRules().fitted_to(documents)
    )
    return evaluated_df.select(
        "doc_id", *count_columns, "base_failed", "kept", "reason", "ratio"
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write documents to Arrow token files and read back each document's location and checksum."""
    folder = create_scratch_folder(spark, "tokens")
    files = TokenFiles.write(
        _documents(spark, data_dir), folder, _load_tokenizer(), SEQUENCE_TOKENS
    )
    return files.documents().withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `build_packing_plan` on all documents."""
    return build_packing_plan(_documents(spark, data_dir))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count and the first vector in its group."""
    return embedding_dedup.find_near_duplicate_vectors(
        _read_table(spark, data_dir, "embeddings")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 other vectors by inner product for every 50th ``vec_id``."""
    vectors = _read_table(spark, data_dir, "embeddings")
    query_vectors = vectors.filter(F.col("vec_id") % QUERY_ID_STRIDE == 0)
    return VectorIndex.build(vectors).search(query_vectors, N_NEIGHBOURS)


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's 4-byte code in hex, its quantization error and its label's total error."""
    vectors = _read_table(spark, data_dir, "embeddings").select(
        "vec_id", "label", "embedding"
    )
    codebooks, encoded_df = compress(vectors)
    materialized_df = materialize(encoded_df, "codes")
    # Wrap the label in a struct to make the join key null-safe.
    label_errors = materialized_df.groupBy(F.struct("label").alias("key")).agg(
        F.sum("error").alias("label_error")
    )
    return look_up(
        materialized_df, label_errors, {"key": "struct(label)"}, row_id="vec_id"
    ).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(codebooks.sha256()).alias("codebooks_sha256"),
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 matching documents per benchmark item, to flag possible contamination."""
    index = LexicalIndex.build(_documents(spark, data_dir))
    return index.search(_read_table(spark, data_dir, "benchmark"), N_MATCHES)


def build_packing_plan(documents: DataFrame) -> DataFrame:
    """Return each document piece's position in the training sequences and its token id checksum."""
    pieces = packing.split_into_pieces(documents, _load_tokenizer(), SEQUENCE_TOKENS)
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def training_sequences(documents: DataFrame) -> DataFrame:
    """Return the packed sequences with their token ``ids``, ``doc_ids`` and piece ``lengths``."""
    pieces = packing.split_into_pieces(documents, _load_tokenizer(), SEQUENCE_TOKENS)
    return packing.sequences(packing.pack_pieces(pieces, SEQUENCE_TOKENS))


def write_training_shards(sequences: DataFrame, folder: Folder) -> PackedFiles:
    """Write the output of `training_sequences` as sharded Arrow files for training."""
    return PackedFiles.write(
        sequences, folder, _load_tokenizer(), SEQUENCE_TOKENS, N_SHARDS
    )


def chat_digests(events: DataFrame) -> DataFrame:
    """Format a chat log, then parse and hash each conversation's turns and loss-masked text.

    A digest cannot be computed from partial results, so unlike the formatting step, this audit
    aggregates each conversation into one row. Conversations are therefore limited to about a tenth
    of a task's heap.
    """

    def format_turn(turn: Column) -> Column:
        return F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))

    parsed_section = F.struct(
        F.isnull("part").alias("last"),
        "part",
        "section",
        F.array_join(
            F.transform(chat.parse_turns(F.col("text")), format_turn), ""
        ).alias("turns"),
        F.array_join(
            chat.extract_masked_texts(F.col("text"), F.col("loss_spans")), ""
        ).alias("loss"),
    )
    sorted_sections = F.sort_array(F.collect_list(parsed_section))
    turns_text, loss_text = (
        F.array_join(sorted_sections[name], "") for name in ("turns", "loss")
    )
    conversations = chat.render_sections(chat.reconstruct_messages(events)).groupBy(
        "conv_id"
    )
    return conversations.agg(
        F.sum(F.regexp_count("text", F.lit(rf"\Q{chat.TURN_START}\E"))).alias(
            "n_turns"
        ),
        F.sha2(turns_text, 256).alias("turns_sha256"),
        F.length(loss_text).cast("bigint").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        F.sum(F.length("text")).alias("formatted_chars"),
    )


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(get_table_path(data_dir, name))


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_to_cores(_read_table(spark, data_dir, "documents"), "doc_id")


def _load_tokenizer() -> Tokenizer:
    return Tokenizer(read_vocabulary(TOKENIZER_FILE), END_ID)


def _in_fold(fold: int, of: int) -> Column:
    """Return whether a row is in ``fold``, by CRC-32 of ``doc_id`` as a string. False if null."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
