"""DuckDB SQL equivalents of the queries in `slotcast.queries.ingestion`."""

from __future__ import annotations

from slotcast.queries.data_sql import (
    IS_VALID_TIME,
    IS_VALID_DEMAND,
    IS_VALID_KEY,
    LAST_DAY,
    union,
    with_ctes,
)
from slotcast.sources.tables import CSV_NAMES, TEST_COLUMNS, TRAIN_COLUMNS

_NUMBER_PATTERNS = {
    "bigint": "[+-]?[0-9]+",
    "double": r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?",
}

_FILES_CTE = f"""
    SELECT file_id, file_kind,
           string_split(replace(csv_text, chr(13) || chr(10), chr(10)), chr(10)) AS lines,
           CASE WHEN lines[1] <> '' THEN string_split(lines[1], ',') ELSE [] END AS names,
           {list(CSV_NAMES.values())} AS known
    FROM csv_files
"""
_HEADER_CHECKS_CTE = """
    SELECT *, missing_names = '' AND NOT has_repeats AND NOT leaks_demand AS passed
    FROM (
        SELECT *, len(names)::INT AS n_columns,
               coalesce(array_to_string(
                   [k FOR k IN known IF NOT list_contains(names, k)
                                    AND NOT (file_kind = 'test' AND k IN ('day', 'demand'))],
                   ','), '') AS missing_names,
               len([n FOR n IN names IF list_contains(known, n)])
                   > len([k FOR k IN known IF list_contains(names, k)]) AS has_repeats,
               file_kind = 'test' AND list_contains(names, 'demand') AS leaks_demand
        FROM files)
"""


def _parse_lines_sql(file_kind: str, schema: dict[str, str]) -> str:
    raw_fields = {
        name: f"nullif(nullif(fields[list_position(names, '{CSV_NAMES[name]}')], ''), 'NaN')"
        for name in schema
    }
    raw_fields["day_no"] = (
        f"if(day_defaulted, ({LAST_DAY} + 1)::VARCHAR, {raw_fields['day_no']})"
    )
    has_invalid_number = " OR ".join(
        f"""({raw_fields[name]} IS NOT NULL AND (try_cast({raw_fields[name]} AS {dtype}) IS NULL
             OR NOT regexp_full_match({raw_fields[name]}, '{_NUMBER_PATTERNS[dtype]}')))"""
        for name, dtype in schema.items()
        if dtype in _NUMBER_PATTERNS
    )
    cast_columns = ", ".join(
        f"try_cast({raw_fields[name]} AS {schema[name]}) AS {name}" for name in schema
    )
    return with_ctes(
        f"""
        SELECT file_id, line_no, status, {"day_defaulted," if file_kind == "test" else ""}
               {", ".join(f"if(status = 'ok', {name}, NULL) AS {name}" for name in schema)}
        FROM with_status
        """,
        files=_FILES_CTE,
        checked=_HEADER_CHECKS_CTE,
        numbered=f"""
            SELECT file_id, names, NOT list_contains(names, 'day') AS day_defaulted,
                   unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
            FROM checked WHERE passed AND file_kind = '{file_kind}'
        """,
        split="SELECT *, string_split(line, ',') AS fields FROM numbered",
        typed=f"""
            SELECT *, {cast_columns}, {has_invalid_number} AS bad_number
            FROM split WHERE line_no > 1 AND line <> ''
        """,
        with_status=f"""
            SELECT *, CASE WHEN len(fields) <> len(names) THEN 'fields'
                           WHEN bad_number THEN 'number'
                           WHEN NOT {IS_VALID_KEY} THEN 'key'
                           WHEN NOT {IS_VALID_TIME} THEN 'time'
                           WHEN NOT {IS_VALID_DEMAND if file_kind == "train" else "true"} THEN 'demand'
                           ELSE 'ok' END AS status
            FROM typed
        """,
    )


HEADER_CHECK_RESULTS = with_ctes(
    "SELECT * EXCLUDE (lines, names, known) FROM checked",
    files=_FILES_CTE,
    checked=_HEADER_CHECKS_CTE,
)
TRAIN_LINES = _parse_lines_sql("train", TRAIN_COLUMNS)
TEST_LINES = _parse_lines_sql("test", TEST_COLUMNS)

FEED_FAILURES = union(
    f"""
    SELECT '{name}' AS check_name, count(*) AS n_rows, count(*) FILTER (NOT {condition}) AS n_failed,
           min(message_id) FILTER (NOT {condition}) AS first_message_id, n_failed = 0 AS passed
    FROM demand_feed
    """
    for name, condition in {
        **{name: f"({name} IS NOT NULL)" for name in ("row_id", "geohash", "day_no")},
        "time_text": IS_VALID_TIME,
        "demand": IS_VALID_DEMAND,
    }.items()
)
