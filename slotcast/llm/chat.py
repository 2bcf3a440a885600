r"""Convert chat logs to training text: replay the events, then render turns with a loss mask.

Only built-in DataFrame functions are used, so no Python runs on executors. A turn is rendered as

    <|im_start|>role\ntext<|im_end|>\n

Message text is escaped by inserting one extra backslash wherever ``<`` is followed by zero or more
backslashes and ``|``. This prevents marker injection, leaves other backslashes unchanged, and is
exactly reversed by `unescape`. Roles are URL-encoded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotcast.operators.skew import SALT_COUNT_COLUMN, find_hot_keys
from slotcast.operators.windows import with_running_totals

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

# A delta appends to the message text. Every other event kind overwrites it.
DELTA = "delta"
EVENT_KINDS = ("post", DELTA, "edit", "regenerate")

TURNS_PER_PART = 256
EVENTS_PER_RUN = 4096

_PART_KEY = ("conv_id", "part")
_MESSAGE_KEY = (*_PART_KEY, "turn", "message_id")
_MESSAGE_SORT_COLUMNS = ("turn", "role", "text")


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def turns_to_events(turns: DataFrame) -> DataFrame:
    """Convert completed turns to an event log, where each row posts a separate message."""
    selected_turns = turns.select("conv_id", "turn", "role", "text")
    event_columns = {
        "message_id": F.monotonically_increasing_id(),
        "seq": F.lit(0),
        "kind": F.lit("post"),
    }
    return selected_turns.withColumns(event_columns)


def reconstruct_messages(
    events: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Reconstruct messages from an event log.

    The output columns are ``conv_id``, ``part``, ``section``, ``turn``, ``role`` and ``text``.

    ``conv_id``, ``turn`` and ``message_id`` form the message key, and ``seq`` orders events
    chronologically. ``kind`` determines how ``text`` is applied: ``post`` creates the message,
    ``delta`` appends to it, ``edit`` replaces it, and ``regenerate`` discards it and starts over. A
    message takes the first non-null ``role`` among its events.

    Merging events is associative, so runs of `EVENTS_PER_RUN` are pre-aggregated independently, and
    no task has to collect all raw events of a heavily updated message. The log is then partitioned
    by conversation, in parts of ``turns_per_part`` turn numbers, so long conversations are also
    spread across tasks. Null or duplicate turn numbers can give a part more than ``turns_per_part``
    messages. Such a part is split by rank into sections of that size, with ranks computed across
    partitions if the part is a hot key.

    Duplicate events are applied once. Ties on ``seq`` put replacements before appends, then sort by
    text. A null ``seq`` sorts first, a null text or role becomes an empty string, and nulls in the
    message key are grouped like any other value. Events with a null or unknown kind are ignored, as
    are extra columns. Text is never truncated. An empty log produces no messages.
    """
    valid_events = events.filter(F.col("kind").isin(*EVENT_KINDS)).select(
        "conv_id",
        F.floor(F.col("turn") / turns_per_part).alias("part"),
        "turn",
        "message_id",
        F.floor(F.col("seq") / EVENTS_PER_RUN).alias("run"),
        "seq",
        (F.col("kind") == DELTA).alias("appends"),
        F.coalesce("text", F.lit("")).alias("text"),
        "role",
    )
    hot_keys = find_hot_keys(valid_events, _PART_KEY)
    runs = _fold(valid_events, [*_MESSAGE_KEY, "run"])
    if hot_keys:
        marked = hot_keys.mark(runs, _PART_KEY)
        is_hot = F.isnotnull(SALT_COUNT_COLUMN)
        ranked = _rank_within_partitions(marked.filter(~is_hot)).union(
            _rank_across_partitions(marked.filter(is_hot))
        )
    else:
        ranked = _rank_within_partitions(runs)
    return ranked.selectExpr(
        *_PART_KEY,
        f"(rank - 1) div {turns_per_part} AS section",
        *_MESSAGE_SORT_COLUMNS,
    )


def render_sections(
    messages: DataFrame, loss_roles: Sequence[str] = ("assistant",)
) -> DataFrame:
    """Render one row per section: ``conv_id``, ``part``, ``section``, ``text`` and ``loss_spans``.

    ``messages`` is the output of `reconstruct_messages`, whose partitioning is reused. Each span
    holds the zero-based ``start`` and the ``length``, in code points, of the escaped text of one
    message whose role is in ``loss_roles``. Messages are ordered by turn, role and text. Those with
    a null turn form the null part, which comes last. Concatenating the sections of all parts in
    order gives the full conversation.
    """
    section_key = [*_PART_KEY, "section"]
    header = F.concat(F.lit(TURN_START), F.url_encode("role"), F.lit("\n"))
    section_window = Window.partitionBy(*section_key).orderBy(*_MESSAGE_SORT_COLUMNS)
    turn_offset = F.sum(F.length("rendered")).over(
        section_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    turns = (
        messages.select(*section_key, *_MESSAGE_SORT_COLUMNS)
        .withColumns({"header": header, "body": escape(F.col("text"))})
        .withColumn("rendered", F.concat("header", "body", F.lit(TURN_END)))
        .withColumns(
            {"skip": F.length("header"), "length": F.length("body").cast("bigint")}
        )
        .withColumn("before", F.zeroifnull(turn_offset))
    )
    span = F.struct(F.expr("before + skip").alias("start"), "length")
    sorted_turns = F.sort_array(F.collect_list(F.struct("before", "rendered")))
    spans = F.sort_array(F.collect_list(F.when(F.col("role").isin(*loss_roles), span)))
    text = F.array_join(sorted_turns["rendered"], "")
    return turns.groupBy(*section_key).agg(
        text.alias("text"), spans.alias("loss_spans")
    )


def parse_turns(text: Column) -> Column:
    """Parse rendered text into an array of turns, each with a ``role`` and unescaped ``text``."""

    def parse_turn(turn: Column) -> Column:
        role_and_body = F.split(F.substring_index(turn, TURN_END, 1), "\n", 2)
        role = F.url_decode(role_and_body[0])
        body = unescape(role_and_body[1])
        return F.struct(role.alias("role"), body.alias("text"))

    return F.transform(
        F.array_remove(F.split(text, rf"\Q{TURN_START}\E"), ""), parse_turn
    )


def extract_masked_texts(text: Column, loss_spans: Column) -> Column:
    """Return the unescaped text covered by each span of the loss mask."""

    def extract_span(span: Column) -> Column:
        return unescape(
            text.substr((span["start"] + 1).cast("int"), span["length"].cast("int"))
        )

    return F.transform(loss_spans, extract_span)


def _rank_within_partitions(runs: DataFrame) -> DataFrame:
    """Merge runs into messages and ``rank`` them within each part, one task per part."""
    messages = _fold(runs.repartition(*_PART_KEY), _MESSAGE_KEY).fillna({"role": ""})
    rank = F.row_number().over(
        Window.partitionBy(*_PART_KEY).orderBy(*_MESSAGE_SORT_COLUMNS)
    )
    return messages.select(*_PART_KEY, *_MESSAGE_SORT_COLUMNS, rank.alias("rank"))


def _rank_across_partitions(runs: DataFrame) -> DataFrame:
    """Merge runs into messages and rank them, for parts too large for a single task."""
    messages = _fold(runs, _MESSAGE_KEY).fillna({"role": ""})
    keyed = messages.select(
        F.struct(*_PART_KEY).alias("owner"),
        F.struct(*_MESSAGE_SORT_COLUMNS, "message_id").alias("message"),
    )
    ranked = with_running_totals(keyed, ["owner"], "message", F.lit(1))
    return ranked.select(
        "owner.*",
        *(f"message.{name}" for name in _MESSAGE_SORT_COLUMNS),
        "running_total",
    )


def _fold(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each group's events into one event equivalent to applying them all in order."""
    sorted_events = F.sort_array(
        F.collect_set(F.struct("seq", "appends", "text", "role"))
    )
    # Only the last replacement and the appends after it contribute to the text.
    n_effective = F.nullif(
        F.array_position(F.reverse("log.appends"), False), F.lit(0)
    ).cast("int")
    effective_texts = F.coalesce(
        F.slice("log.text", -n_effective, n_effective), "log.text"
    )
    grouped = events.groupBy(*keys).agg(sorted_events.alias("log"))
    return grouped.select(
        *keys,
        F.col("log")[0]["seq"].alias("seq"),
        n_effective.isNull().alias("appends"),
        F.array_join(effective_texts, "").alias("text"),
        F.get(F.array_compact("log.role"), 0).alias("role"),
    )
