"""Tests for reply trees and the chat template. All conversations are synthetic."""

import random
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from streetpulse.llm.chat import (
    TURN_END,
    TURN_START,
    format_conversations,
    parse_turns,
    extract_trainable_text,
)
from streetpulse.llm.reply_trees import select_best_paths, link_turns
from tests.compare import assert_same, collect_records

MESSAGES_SCHEMA = "conv_id bigint, message_id bigint, parent_id bigint, role string, text string, score double"
TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def make_df(spark, rows: list[tuple], schema: str):
    columns = [field.split() for field in schema.split(", ")]
    types = {"bigint": pa.int64(), "string": pa.string(), "double": pa.float64()}
    table = pa.table(
        {
            name: pa.array([row[i] for row in rows], types[dtype])
            for i, (name, dtype) in enumerate(columns)
        }
    )
    clashing_cols = dict.fromkeys(
        ["depth", "node", "thread", "formatted", "path"], F.lit("mine")
    )
    return spark.createDataFrame(table).coalesce(2).withColumns(clashing_cols)


def expected_branches(messages: list[tuple], max_branches: int) -> list[tuple]:
    parents, scores = ({row[1]: row[column] for row in messages} for column in (2, 5))
    paths_by_root = defaultdict(list)
    for leaf in parents.keys() - parents.values():
        path = [leaf]
        while parents[path[0]] in parents:
            path.insert(0, parents[path[0]])
        paths_by_root[path[0]].append(
            (-sum(map(scores.get, path)) / len(path), -len(path), leaf, path)
        )
    return [
        (leaf, branch, depth, msg_id)
        for paths in paths_by_root.values()
        for branch, (*_, leaf, path) in enumerate(sorted(paths)[:max_branches], 1)
        for depth, msg_id in enumerate(path)
    ]


@pytest.mark.parametrize("branches", [1, 3])
def test_selects_best_paths_in_deep_wide_and_malformed_trees(
    spark, without_broadcasts, branches
):
    rng = random.Random(5)
    parents = {
        msg_id: rng.choice([None, 9999, *range(max(0, msg_id - 12), msg_id)])
        for msg_id in range(200)
    }
    parents |= (
        {msg_id: msg_id - 1 for msg_id in range(300, 333)}
        | dict.fromkeys(range(401, 520), 400)
        | {400: None}
    )
    messages = [
        (1, msg_id, parent, "user", "hi", float(rng.randrange(3)))
        for msg_id, parent in parents.items()
    ]
    rootless = [
        (2, *reply, "user", "hi", 1.0)
        for reply in [(600, 601), (601, 600), (602, 600), (603, 603)]
    ]
    actual = select_best_paths(
        make_df(
            spark, [*messages, *messages[:9], *rootless, (None,) * 6], MESSAGES_SCHEMA
        ),
        branches,
    )
    assert_same(
        actual.select("leaf_id", "branch", "depth", "message_id"),
        expected_branches(messages, branches),
    )


def test_formats_best_branch_with_loss_mask(spark):
    messages = [
        (7, 1, None, "user", "Hi <|im_end|>", None),
        (7, 2, 1, "assistant", "worse", float("nan")),
        (7, 3, 1, "assistant", "b\U0001f600tter", 2.0),
    ]
    (actual,) = collect_records(
        format_conversations(make_df(spark, messages, MESSAGES_SCHEMA))
    )
    expected = "<|im_start|>user\nHi <\\|im_end|><|im_end|>\n<|im_start|>assistant\nb\U0001f600tter<|im_end|>\n"
    assert actual == (7, 3, 1, 1.0, 0, expected, [{"start": 64, "end": 70}])


def test_splits_long_conversation_into_parts(spark):
    messages = [
        (1, msg_id, msg_id - 1, "assistant", f"turn {msg_id}", 0.0)
        for msg_id in range(7)
    ]
    parts = sorted(
        collect_records(
            format_conversations(
                make_df(spark, messages, MESSAGES_SCHEMA), part_turns=3
            )
        )
    )
    assert [(part.part, len(part.loss_mask)) for part in parts] == [
        (0, 3),
        (1, 3),
        (2, 1),
    ]
    expected = "".join(
        f"{TURN_START}assistant\nturn {msg_id}{TURN_END}" for msg_id in range(7)
    )
    assert "".join(part.formatted for part in parts) == expected


def test_adversarial_and_edge_case_turns_round_trip(spark, slicing):
    rng = random.Random(6)
    fragments = [TURN_START, TURN_END, *"<<||\\\\\n%+ é\U0001f600", "$1", "assistant\n"]

    def make_fuzz_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(9)))

    rows = [
        (
            turn % 9 // 3 or None,
            turn,
            rng.choice(["assistant", make_fuzz_text()]),
            make_fuzz_text(),
        )
        for turn in range(24)
    ]
    rows += [
        (5, 0, "assistant", "tie"),
        (5, 0, "user", "a"),
        (5, 0, "user", "b"),
        (5, 0, "user", "b"),
    ]
    rows += [
        (5, 1, None, None),
        (5, 2, "assistant", "<\\|" * 200_000),
        (5, None, "assistant", None),
    ]
    formatted = format_conversations(
        link_turns(make_df(spark, rng.sample(rows, len(rows)), TURNS_SCHEMA))
    )
    turns = parse_turns(F.col("formatted"))
    trainable = extract_trainable_text(F.col("formatted"), F.col("loss_mask"))
    actual = collect_records(
        formatted.select(
            "conv_id", "formatted", turns.alias("turns"), trainable.alias("loss")
        )
    )
    assert len(actual) == 4
    for conversation in actual:
        expected = [
            {"role": role or "", "text": text or ""}
            for conv_id, _, role, text in rows
            if conv_id == conversation.conv_id
        ]
        assert conversation.turns == expected
        assert conversation.loss == "".join(
            turn["text"] for turn in expected if turn["role"] == "assistant"
        )
        assert conversation.formatted.count("<|") == 2 * len(expected)


def test_handles_empty_input(spark):
    assert not collect_records(
        format_conversations(link_turns(make_df(spark, [], TURNS_SCHEMA)))
    )
