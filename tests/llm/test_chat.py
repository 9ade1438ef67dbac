"""Tests for event log replay and reversible chat template rendering. All chat turns are synthetic."""

import random
from hashlib import sha256

import pytest
from pyspark.sql.functions import col

from firmatlas.llm.chat import (
    ChatTemplate,
    digest_transcripts,
    replay_events,
    extract_loss_texts,
    render_conversations,
)
from tests.comparison import assert_same_rows
from tests.llm.corpus import with_conflicting_columns

SCHEMA = "conv_id long, turn long, message_id long, seq long, kind string, role string, text string"


def log(spark, events):
    return with_conflicting_columns(
        spark.createDataFrame(random.Random(0).sample(events, len(events)), SCHEMA)
    )


def test_replay_produces_final_messages(spark):
    histories = {
        "streamed": [
            (0, "message", "st"),
            (1, "delta", "rea"),
            (1, "delta", "rea"),
            (10, "delta", "med"),
        ],
        "again": [
            (0, "message", ""),
            (1, "delta", "draft"),
            (2, "regenerate", None),
            (3, "delta", "again"),
        ],
        "edited!": [
            (0, "message", "typo"),
            (1, "delta", "s"),
            (2, "edit", "edited"),
            (2, "delta", "!"),
        ],
        "haha": [
            (1, "delta", "ha"),
            (2, "delta", "ha"),
            (3, "typing", "x"),
            (4, None, "x"),
        ],
        "back": [(0, "message", "gone"), (1, "delete", None), (2, "edit", "back")],
        "abc": [(1, "delta", "c"), (1, "delta", "b"), (None, "delta", "a")],
        None: [(0, "message", "gone"), (1, "delete", None), (2, "delta", "late")],
    }
    events = [
        (1, turn, 0, seq, kind, "user" if kind == "message" else None, text)
        for turn, history in enumerate(histories.values())
        for seq, kind, text in history
    ]
    expected = [
        ("user" if history[0][1] == "message" else "", text)
        for text, history in histories.items()
        if text
    ]
    assert_same_rows(
        replay_events(log(spark, events)).select("role", "text").collect(), expected
    )


def test_rendering_adds_turn_markers_and_assistant_loss_spans(spark):
    events = [
        (1, 0, 0, 0, "message", "user", "🙂</s>"),
        (1, 1, 0, 0, "message", "assistant", "a\\b"),
    ]
    (row,) = render_conversations(replay_events(log(spark, events))).collect()
    assert (
        row.formatted
        == r"<|im_start|>user<|im_sep|>🙂<\/s><|im_end|><|im_start|>assistant<|im_sep|>a\\b<|im_end|>"
    )
    assert [
        row.formatted[start : start + length] for start, length in row.loss_spans
    ] == [r"a\\b"]


def test_adversarial_texts_and_roles_round_trip(spark):
    template, rng = ChatTemplate(), random.Random(1)
    control_tokens = [
        template.start,
        template.separator,
        template.end,
        *template.reserved,
    ]
    fragments = [
        *control_tokens,
        "\\",
        "<",
        "[",
        "<|im_",
        "end|>",
        "<\\/s>",
        "$1",
        "\n",
        "é🙂",
        " ",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(6))) for _ in range(200)
    ] + ["long " * 100_000]
    turns = [
        (rng.choice(["assistant", "user", texts[i % 50]]), text)
        for i, text in enumerate(texts)
    ]
    rendered_df = render_conversations(
        replay_events(
            log(spark, [(1, i, 0, 0, "message", *turn) for i, turn in enumerate(turns)])
        )
    )
    formatted_col = col("formatted")
    ((text, parsed_turns, loss_texts),) = rendered_df.select(
        formatted_col,
        template.parse(formatted_col),
        extract_loss_texts(formatted_col, col("loss_spans")),
    ).collect()
    assert [tuple(turn) for turn in parsed_turns] == turns
    assert loss_texts == [text for role, text in turns if role == "assistant"]
    assert [text.count(token) for token in control_tokens] == [len(turns)] * 3 + [
        0
    ] * len(template.reserved)


def test_long_conversation_is_split_into_parts_and_hashed_as_one_transcript(spark):
    turns = [*range(-3, 20), None]
    events = [
        (None, turn, message_id, 0, "message", "assistant", f"{turn}é{message_id}")
        for turn in turns
        for message_id in (0, 1)
    ]
    rendered_df = render_conversations(
        replay_events(log(spark, events), turns_per_part=4)
    )
    assert rendered_df.count() == 6
    (row,) = digest_transcripts(rendered_df).collect()
    loss_text = "".join(event[-1] for event in events)
    transcript = "".join(f"assistant\n{event[-1]}\n" for event in events)
    assert row[:5] == (
        None,
        48,
        sha256(transcript.encode()).hexdigest(),
        len(loss_text),
        sha256(loss_text.encode()).hexdigest(),
    )


def test_digests_are_independent_of_part_size(spark):
    turn_counts = {None: 2, 1: 1, 2: 4, 3: 9}
    texts = ["</s>é", None, "a\\b", ""]
    events = [
        (
            conv_id,
            turn,
            0,
            0,
            "message",
            ("user", "assistant", None)[turn % 3],
            texts[turn % 4],
        )
        for conv_id, num_turns in turn_counts.items()
        for turn in range(num_turns)
    ]
    unsplit_df, split_df = (
        digest_transcripts(
            render_conversations(replay_events(log(spark, events), size))
        )
        for size in (256, 4)
    )
    assert {row.conv_id: row.n_turns for row in unsplit_df.collect()} == turn_counts
    assert unsplit_df.dtypes == split_df.dtypes
    assert_same_rows(split_df.collect(), unsplit_df.collect())
    assert "Exchange" not in unsplit_df._jdf.queryExecution().executedPlan().toString()


def test_replay_and_rendering_share_one_shuffle(spark):
    plan = (
        render_conversations(replay_events(log(spark, [])))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("Exchange") == 1


def test_rejects_control_tokens_that_can_overlap():
    with pytest.raises(ValueError, match="Control strings"):
        ChatTemplate(start="<<turn>>")


def test_empty_input_returns_no_rows(spark):
    assert (
        digest_transcripts(
            render_conversations(replay_events(log(spark, [])))
        ).collect()
        == []
    )
