"""Small synthetic tables for the tests. Many values are deliberately invalid."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from slotcast.models.settings import Budget
from slotcast.sources.tables import CSV_NAMES, TABLE_COLUMNS

# Three boosting rounds with a high learning rate, all trained as a single forest.
FAST_BUDGET = Budget(round_limit=3, min_refit_rounds=2, forest_step=3.0, stride=100)

NAN, INF = math.nan, math.inf
HOT_CELL = "u33dc0"
# Includes short, empty, padded and uppercase geohashes, plus two that sort differently by code point
# than by UTF-16 code unit.
CELLS = [
    "u33dc1",
    "u33dc2",
    "u33df0",
    "u33e00",
    "u34000",
    "U33DC0",
    "u33dc0 ",
    "u3",
    "",
    "Ａ",
    "🚧",
]
ROADS = [
    "Residential",
    "Street",
    "Highway",
    "highway",
    " Street",
    "",
    "Allée",
    "x" * 4000,
    None,
]
WEATHER_VALUES = [
    "Sunny",
    "Rainy",
    "Foggy",
    "Snowy",
    "Hail",
    "",
    "小雨",
    "(missing)",
    None,
    None,
]
INVALID_TIMES = [
    "24:00",
    "7:60",
    "8:5",
    " 6:45",
    "6:45\n",
    "７:１５",
    "-1:30",
    "007:15",
    "noon",
    "",
    None,
]
TRAIN_HEADER = ",".join(CSV_NAMES.values())
TEST_HEADER = TRAIN_HEADER.removesuffix(",demand")

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def reading(row_id, geohash=HOT_CELL, day_no=48, time_text="7:15", **others) -> dict:
    """Build one reading. Unspecified attributes are omitted and load as null."""
    key_fields = {
        "row_id": row_id,
        "geohash": geohash,
        "day_no": day_no,
        "time_text": time_text,
    }
    return key_fields | {"demand": 0.5} | others


def message(message_id: int, offset_seconds: int, row_id: int | None, **values):
    sent_at = datetime(2025, 2, 18, tzinfo=timezone.utc) + timedelta(
        seconds=offset_seconds
    )
    return {"message_id": message_id, "sent_at": sent_at, **reading(row_id, **values)}


def arrow(table_name: str, rows: list[dict]) -> pa.Table:
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in TABLE_COLUMNS[table_name].items()}
    )
    return pa.Table.from_pylist(rows, schema)


def frame(
    spark: SparkSession, rows: list[dict], table_name: str = "demand_train"
) -> DataFrame:
    return spark.createDataFrame(arrow(table_name, rows))


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(arrow(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate all tables. A third of train shares one (cell, day, slot) key; day 47 is absent."""
    rng = random.Random(seed)
    ids = [-(2**62), 2**62, *rng.sample(range(-500, 5000), 1498)]
    train = [
        _make_random_reading(rng, row_id, [43, 45, 46, 48, 49]) for row_id in ids[:1000]
    ]
    for row_id in ids[1000:]:
        hot_key = {"geohash": HOT_CELL, "time_text": f"7:{15 + row_id % 15}"}
        train.append(_make_random_reading(rng, row_id, [48]) | hot_key)
    train += [
        reading(6000, "blank0", 46, "0:00", demand=0.0),
        reading(
            6001,
            "tied00",
            46,
            "23:59",
            road_type="🚧",
            weather="Snowy",
            temperature=1.0,
        ),
        reading(
            6002,
            "tied00",
            48,
            "00:14",
            road_type="Ａ",
            weather="Foggy",
            temperature=2.0,
        ),
        reading(6003, "tied00", 49, "12:00", demand=1.0),
    ]
    test = [
        _make_random_reading(rng, row_id, [42, 48, 49, 49, 50, 53])
        for row_id in range(300)
    ]
    unseen_or_rare_cells = ["u33dc9", "u33dz9", "u33zz9", "zzzzzz", "blank0", "tied00"]
    test += [
        reading(300 + index, cell, 49)
        for index, cell in enumerate(unseen_or_rare_cells)
    ]
    return {
        "demand_train": train,
        "demand_test": test,
        "demand_feed": _make_feed_messages(rng, ids[:60] + ids[-20:]),
        "csv_files": _make_csv_files(),
        **_make_past_run_tables(rng),
    }


def _make_random_reading(rng: random.Random, row_id: int, days: list[int]) -> dict:
    cell = HOT_CELL if rng.random() < 0.2 else rng.choice(CELLS)
    hour = rng.choice([0, 1, 6, 7, 7, 8, 9, 10, 11, 17, 21, 23])
    return reading(
        row_id,
        cell,
        rng.choice(days),
        rng.choice(["{}:{:02}", "{:02}:{:02}"]).format(
            hour, rng.choice([0, 15, 22, 30, 45, 59])
        ),
        road_type=rng.choice(ROADS),
        lanes=rng.choice([1.0, 2.0, 2.0, 1.5, 0.0, -0.0, 1e6, NAN, None]),
        large_vehicles=rng.choice(["Allowed", "Not Allowed", "allowed", None]),
        landmarks=rng.choice(["Yes", "No", "Yes ", None]),
        temperature=rng.choice(
            [rng.gauss(10, 8), rng.gauss(10, 8), 12.5, -99.9, NAN, None]
        ),
        weather=rng.choice(WEATHER_VALUES),
        demand=rng.choice([rng.random() ** 3, rng.random() ** 3, 0.25]),
    )


def _make_feed_messages(rng: random.Random, existing_ids: list[int]) -> list[dict]:
    invalid_overrides = [{"time_text": text} for text in INVALID_TIMES]
    invalid_overrides += [
        {"demand": value} for value in (None, NAN, INF, -INF, -0.01, 1.01)
    ]
    invalid_overrides += [
        {"row_id": None},
        {"geohash": None},
        {"day_no": None, "time_text": "noon"},
    ]
    messages = []
    for message_id in rng.sample(range(1000), 400):
        row_id = rng.choice([*existing_ids, *range(9000, 9040)])
        values = _make_random_reading(rng, row_id, [45, 47, 48, 49])
        override = rng.choice(invalid_overrides) if rng.random() < 0.3 else {}
        messages.append(
            message(message_id, rng.randrange(4) * 3600, **values) | override
        )
    messages += rng.sample(messages, 40) + [messages[0]] * 200
    rng.shuffle(messages)
    return messages


def _make_csv_files() -> list[dict]:
    valid_line = "1,u33dc0,48,7:15,Street,2,Allowed,Yes,12.5,Sunny"
    lines = [
        f"{valid_line},0.5",
        f"{valid_line},0.5",
        "",
        " ",
        valid_line,
        f"{valid_line},0.5,surplus",
        TRAIN_HEADER,
        '+2, u33 ,-3,07:59,NaN,1.e1,,,-.5E-1,"Rainy",1',
        *(
            f"{valid_line},{text}"
            for text in ("", "NaN", "nan", "1.5", "1e999", "0.5 ", "0.5d", "0x1")
        ),
        *(
            f"{index},u33dc0,48,7:15,,,,,,,0"
            for index in ("", "1.0", "1e3", 2**63, -(2**63), "１")
        ),
        "3,NaN,48,noon,,,,,,,2",
        "4,u33dc0,48,24:00,,,,,,,2",
    ]
    reversed_column_lines = [
        ",".join(reversed(line.split(",")))
        for line in (TRAIN_HEADER, f"{valid_line},0.25")
    ]
    missing_day_lines = [
        TEST_HEADER.replace("day,", ""),
        valid_line.replace("48,", ""),
        valid_line,
        ",,,,,,,,",
    ]
    contents_by_kind = {
        "train": [
            "\n".join([TRAIN_HEADER, *lines]),
            "\r\n".join([TRAIN_HEADER, *lines, ""]),
            "\n".join(reversed_column_lines),
            f"{TRAIN_HEADER},Note,Note\n{valid_line},0.5,a,b\n{valid_line},0.5,a,b\r",
            f"{TRAIN_HEADER},day\n{valid_line},0.5,48",
            f"{TRAIN_HEADER.lower()}\n{valid_line},0.5",
            f"{TEST_HEADER}\n{valid_line}",
            f"\n{TRAIN_HEADER}",
            f"{TRAIN_HEADER}\r",
            TRAIN_HEADER,
            ",",
            "",
            None,
        ],
        "test": [
            f"{TEST_HEADER}\r\n{valid_line}\r\n{valid_line.replace('48', '')}\r\n{valid_line},0\r\n",
            "\n".join(missing_day_lines),
            f"{TRAIN_HEADER}\n{valid_line},0",
            f"day,{TEST_HEADER}\n48,{valid_line}",
            None,
        ],
    }
    files = [
        {"file_kind": kind, "csv_text": text}
        for kind in contents_by_kind
        for text in contents_by_kind[kind]
    ]
    return [file | {"file_id": file_id} for file_id, file in enumerate(files)]


def _make_past_run_tables(rng: random.Random) -> dict[str, list[dict]]:
    rows, scores = [], []
    for past_id in range(150):
        row = _make_random_reading(rng, past_id, [41, 42])
        is_test = past_id % 5 == 0
        for model, noise in {"a": 0.03, "b": 0.04, "c": 0.05, "A": 0.2}.items():
            for fold in range(1, 6) if is_test else [1 + past_id % 4]:
                if rng.random() < 0.9 and past_id != 10:
                    score = math.log1p(row["demand"]) + rng.gauss(0.01, noise)
                    edge_cases = [[score], [0.9], [None, NAN], [INF, -INF], [0.0, -0.0]]
                    extra_scores = rng.choice([[]] * 8 + edge_cases)
                    score_key = {
                        "past_id": past_id,
                        "model_name": model,
                        "fold_no": fold,
                    }
                    scores += [
                        score_key | {"log_score": value}
                        for value in (score, *extra_scores)
                    ]
        demand_override = {"demand": None} if is_test or past_id % 37 == 0 else {}
        if past_id < 145:
            split = "test" if is_test else "valid"
            rows.append(
                row | demand_override | {"past_id": past_id, "split_name": split}
            )
    hot_key = {"past_id": 1, "model_name": "a", "fold_no": 2}
    scores += [hot_key | {"log_score": rng.random() / 4} for _ in range(600)]
    rng.shuffle(scores)

    valid_predictions = [(past_id, past_id / 140) for past_id in range(0, 145, 5)]
    entries = {
        "sound": valid_predictions,
        "Sound": [*valid_predictions[1:], valid_predictions[1]],
        "broken": [
            *valid_predictions[3:],
            (None, 0.5),
            (None, NAN),
            (1, INF),
            (1, -0.1),
            (5, None),
            (20, 1.2),
        ],
        "one value": [(0, 0.5)],
        "": [(None, None)],
    }
    submissions = [
        {"entry_name": name, "past_id": past_id, "demand": demand}
        for name in entries
        for past_id, demand in entries[name]
    ]
    return {"past_rows": rows, "past_scores": scores, "past_submissions": submissions}
