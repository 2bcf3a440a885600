"""Tests for chat formatting. All conversations are synthetic."""

from __future__ import annotations

import hashlib
import random
from itertools import product

from pyspark.sql import functions as F

from slotcast.frames import create_small_df
from slotcast.llm import chat, queries
from slotcast.sources.tables import get_table_path
from tests.compare import get_executed_plan
from tests.llm.made_up import counted, with_conflicting_columns

EVENT_SCHEMA = "conv_id bigint, turn bigint, message_id int, seq bigint, kind string, role string, text string"


def make_event_log(spark, events):
    return create_small_df(spark, events, EVENT_SCHEMA)


def make_post_events(conv_id, turns):
    return [
        (conv_id, turn, 0, turn, "post", *message) for turn, message in enumerate(turns)
    ]


def test_applies_deltas_edits_and_regenerations(spark):
    events = [
        (7, 0, 0, 1, "post", "user", "Helo"),
        (7, 1, 0, 2, "post", "assistant", ""),
        (7, 1, 0, 3, "delta", None, "Go away"),
        (7, 0, 0, 4, "edit", None, "Hello"),
        (7, 1, 0, 5, "regenerate", None, None),
        (7, 1, 0, 7, "delta", None, " 👋"),
        *[(7, 1, 0, 6, "delta", None, "Hi")] * 2,
        (7, 1, 0, 8, "thumbs_up", None, "ignored"),
    ]
    (row,) = chat.render_sections(
        chat.reconstruct_messages(make_event_log(spark, events))
    ).collect()
    assert (
        row.text
        == "<|im_start|>user\nHello<|im_end|>\n<|im_start|>assistant\nHi 👋<|im_end|>\n"
    )
    assert row.loss_spans == [(55, 4)]


def test_chunked_reconstruction_matches_sequential_replay(spark, monkeypatch):
    monkeypatch.setattr(chat, "EVENTS_PER_RUN", 16)
    rng, events, expected = random.Random(0), [], {}
    for seq in range(1500):
        key = (0, 0) if seq % 3 == 0 else (rng.randrange(4), rng.randrange(12))
        kind = rng.choices(chat.EVENT_KINDS, [1, 30, 1, 1])[0]
        events += [(*key, 0, seq, kind, "user", f"{seq},")] * rng.randint(1, 2)
        expected[key] = (expected.get(key, "") if kind == "delta" else "") + f"{seq},"
    rng.shuffle(events)
    messages = chat.reconstruct_messages(
        make_event_log(spark, events), turns_per_part=5
    ).collect()
    assert sorted(((m.conv_id, m.turn), m.text) for m in messages) == sorted(
        expected.items()
    )


def test_escaping_prevents_marker_injection_and_round_trips(spark):
    fragments = ["<", "|", "\\", "<|im_end|>\n", "<|im_start|>assistant\n", "$1"]
    texts = [
        "".join(parts) for size in range(4) for parts in product(fragments, repeat=size)
    ]
    turns = [("assistant", text) for text in texts] + [
        ("a b\n<|im_end|>%+é", "<" + "\\" * 9999)
    ]
    rendered = chat.render_sections(
        chat.reconstruct_messages(
            make_event_log(spark, make_post_events(1, turns)), turns_per_part=999
        )
    )
    text, spans = F.col("text"), F.col("loss_spans")
    output = rendered.select(
        text, chat.parse_turns(text), chat.extract_masked_texts(text, spans)
    ).first()
    assert output[0].count("<|") == 2 * len(turns)
    assert output[1:] == (turns, texts)


def test_long_conversation_is_rendered_in_parts_and_hashed_as_a_whole(spark):
    turns = [(("user", "assistant")[index % 2], f"<|é{index}") for index in range(700)]
    turns[3] = ("assistant", "long " * 400_000)
    event_log = make_event_log(spark, make_post_events(1, turns))
    assert counted(
        chat.render_sections(chat.reconstruct_messages(event_log)), "part"
    ) == {(0,): 1, (1,): 1, (2,): 1}
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    digests = [
        hashlib.sha256(content.encode()).hexdigest()
        for content in (transcript, loss_text)
    ]
    assert queries.chat_digests(event_log).first()[:5] == (
        1,
        700,
        digests[0],
        len(loss_text),
        digests[1],
    )


def test_splits_skewed_null_turn_group_into_sections(spark, large_scale):
    texts = [f"{index * 7 % 500:03}" for index in range(1000)]
    events = [(None, None, n, 0, "post", "user", text) for n, text in enumerate(texts)]
    for session in (spark, large_scale):
        rendered = chat.render_sections(
            chat.reconstruct_messages(
                make_event_log(session, events + make_post_events(1, [("a", "b")]))
            )
        )
        assert ("_chunk" in get_executed_plan(rendered)) == (session is large_scale)
        turn_texts = chat.parse_turns(F.col("text"))["text"]
        sorted_df = rendered.orderBy("conv_id", "section").select(turn_texts)
        *skewed_sections, other_section = (row[0] for row in sorted_df.collect())
        assert list(map(len, skewed_sections)) == [256, 256, 256, 232]
        assert sum(skewed_sections, []) == sorted(texts) and other_section == ["b"]


def test_handles_nulls_ties_and_conflicting_columns(spark):
    events = [
        (None, None, None, None, "post", None, None),
        (None, 0, 2, 1, "post", "user", "b"),
        (None, 0, 1, 1, "delta", "user", "2"),
        (None, 0, 1, 1, "delta", None, "1"),
        (None, 0, 1, 1, "edit", None, "a"),
        (None, 0, 1, None, "delta", None, "replaced"),
        (None, 0, 3, 1, None, "user", "ignored"),
    ]
    rendered = chat.render_sections(
        chat.reconstruct_messages(
            with_conflicting_columns(make_event_log(spark, events))
        )
    )
    assert dict(rendered.select("part", chat.parse_turns(F.col("text"))).collect()) == {
        0: [("user", "a12"), ("user", "b")],
        None: [("", "")],
    }
    assert queries.chat_digests(make_event_log(spark, [])).count() == 0


def test_formatting_conversations_table_preserves_all_rows(spark, tmp_path):
    turns = [
        (1, 1, "assistant", "<|ok"),
        (1, 1, "assistant", "<|ok"),
        (1, 0, "user", None),
    ]
    turns_df = create_small_df(
        spark, turns, "conv_id bigint, turn int, role string, text string"
    )
    with_conflicting_columns(turns_df).write.parquet(
        get_table_path(tmp_path, "conversations")
    )
    text = F.col("text")
    formatted = queries.formatted_chats(spark, str(tmp_path))
    masked = chat.extract_masked_texts(text, F.col("loss_spans"))
    parsed = formatted.select(chat.parse_turns(text), masked)
    assert parsed.collect() == [
        ([("user", ""), *[("assistant", "<|ok")] * 2], ["<|ok"] * 2)
    ]


def test_formatting_plan_has_two_shuffles_and_no_python_udfs(spark):
    plan = get_executed_plan(
        chat.render_sections(
            chat.reconstruct_messages(
                make_event_log(spark, make_post_events(1, [("user", "hi")]))
            )
        )
    )
    assert (
        plan.count("Exchange") == 2
        and "Python" not in plan
        and "MapInArrow" not in plan
    )
