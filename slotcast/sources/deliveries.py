"""Header-based parsing of delivered CSV files, each stored whole in the ``csv_text`` column.

Lines end in LF or CRLF. Fields are comma-separated, with no quoting or trimming; an empty field or
``NaN`` is null. Header names are case-sensitive and may be in any order; unknown ones are ignored.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotcast.frames import to_select_exprs
from slotcast.functions.validity import reading_status
from slotcast.sources.tables import CSV_NAMES, TEST_COLUMNS, TRAIN_COLUMNS

LARGE_FILE_BYTES = 256 * 2**10
_LINE_END_PATTERN = r"\r?\n"
_OPTIONAL_IN_TEST = (CSV_NAMES["day_no"], CSV_NAMES["demand"])

# Required format for each numeric type. A cast alone would also accept ' 7' or '1d'.
_NUMBER_PATTERNS = {
    "bigint": r"\A[+-]?[0-9]+\z",
    "double": r"\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z",
}


def validate_headers(files_df: DataFrame) -> DataFrame:
    """Add each file's header ``names`` and their validation results.

    ``passed`` is true if the file has no ``missing_names``, no duplicate known columns
    (``has_repeats``) and, for a test file, no demand column (``leaks_demand``).
    """
    known_names = list(CSV_NAMES.values())
    is_test = F.col("file_kind") == "test"
    required_in_test = [name for name in known_names if name not in _OPTIONAL_IN_TEST]
    required_names = F.when(is_test, F.lit(required_in_test)).otherwise(
        F.lit(known_names)
    )
    names = F.col("names")
    n_known = F.size(F.filter(names, lambda name: name.isin(known_names)))
    first_line = F.substring_index(F.substring_index("csv_text", "\r\n", 1), "\n", 1)
    validation_cols = {
        "n_columns": F.size(names),
        "missing_names": F.array_join(F.array_except(required_names, names), ","),
        "has_repeats": n_known > F.size(F.array_intersect(names, F.lit(known_names))),
        "leaks_demand": is_test & F.array_contains(names, CSV_NAMES["demand"]),
    }
    return (
        files_df.withColumn("header", first_line)
        .withColumn("names", F.expr("if(header <> '', split(header, ','), array())"))
        .withColumns(validation_cols)
        .withColumn(
            "passed",
            F.expr("missing_names = '' AND NOT has_repeats AND NOT leaks_demand"),
        )
    )


def parse_train_files(validated_df: DataFrame) -> DataFrame:
    """Parse train files that passed `validate_headers` into typed rows with a ``status``.

    Empty lines are skipped.
    """
    return _with_status(_parse_lines(validated_df, TRAIN_COLUMNS), TRAIN_COLUMNS)


def parse_test_files(validated_df: DataFrame, default_day: Column) -> DataFrame:
    """Parse test files in the same way as `parse_train_files`.

    Rows from files without a day column get ``default_day`` and are flagged ``day_defaulted``.
    """
    is_day_missing = ~F.array_contains("names", CSV_NAMES["day_no"])
    lines_df = _parse_lines(
        validated_df.withColumn("day_defaulted", is_day_missing), TEST_COLUMNS
    )
    day_no = F.when(F.col("day_defaulted"), default_day).otherwise(F.col("day_no"))
    return _with_status(
        lines_df.withColumn("day_no", day_no), TEST_COLUMNS, "day_defaulted"
    )


def _parse_lines(validated_df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Parse each line into a row. Column positions are resolved once per file, not per line."""
    position_exprs = {}
    text_exprs = {}
    value_exprs = {}
    bad_number_checks = []
    for name, dtype in columns.items():
        text_col = f"_text_{name}"
        position_exprs[f"_at_{name}"] = (
            f"int(array_position(names, '{CSV_NAMES[name]}')) - 1"
        )
        text_exprs[text_col] = f"nullif(nullif(get(fields, _at_{name}), ''), 'NaN')"
        value_exprs[name] = text_col
        if dtype in _NUMBER_PATTERNS:
            is_well_formed = f"{text_col} RLIKE r'{_NUMBER_PATTERNS[dtype]}'"
            value_exprs[name] = (
                f"if({is_well_formed}, try_cast({text_col} AS {dtype}), NULL)"
            )
            bad_number_checks.append(f"({text_col} IS NOT NULL AND {name} IS NULL)")
    return (
        _extract_data_lines(
            validated_df.filter("passed").selectExpr(
                "*", *to_select_exprs(position_exprs)
            )
        )
        .withColumn("fields", F.split("raw_text", ","))
        .selectExpr("*", *to_select_exprs(text_exprs))
        .selectExpr("*", *to_select_exprs(value_exprs))
        .selectExpr("*", f"{' OR '.join(bad_number_checks)} AS has_bad_number")
    )


def _extract_data_lines(files_df: DataFrame) -> DataFrame:
    """Return the non-empty lines after each header, repartitioning large files for parallelism."""
    exploded = F.posexplode(F.split("csv_text", _LINE_END_PATTERN)).alias(
        "line_index", "raw_text"
    )
    lines_df = files_df.select("*", exploded).filter(
        "line_index > 0 AND raw_text <> ''"
    )
    is_large = F.octet_length("csv_text") > LARGE_FILE_BYTES
    small_df, large_df = (
        lines_df.filter(cond).drop("csv_text") for cond in (~is_large, is_large)
    )
    return small_df.unionByName(large_df.repartition("file_id", "line_index"))


def _with_status(
    lines_df: DataFrame, columns: Mapping[str, str], *file_cols: str
) -> DataFrame:
    status = (
        F.when(F.size("fields") != F.col("n_columns"), "fields")
        .when(F.col("has_bad_number"), "number")
        .otherwise(reading_status(with_demand="demand" in columns))
    )
    line_no = F.expr("line_index + 1L AS line_no")
    return lines_df.select(
        "file_id", line_no, status.alias("status"), *file_cols, *columns, "raw_text"
    )
