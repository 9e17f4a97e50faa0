"""All chat turns in this module are synthetic test data."""

import random
from collections import defaultdict
from statistics import mean

from pyspark.sql import functions as F

from tests.llm.corpus import generate_text, uses_python_worker
from tests.support import assert_rows, max_partition_fraction, get_physical_plan
from tillhouse.llm import reply_trees
from tillhouse.llm.chat_template import (
    CONTROL_STRINGS,
    escape,
    extract_span_text,
    parse_turns,
    unescape,
)
from tillhouse.llm.reply_trees import format_conversations, format_reply_trees

MESSAGE_SCHEMA = "conv_id bigint, message_id bigint, parent_id bigint, role string, text string, score double"
TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def brute_force_top_branches(messages, top_n):
    by_id = {row[:2]: row for row in messages}
    parent_keys = {(row[0], row[2]) for row in messages}
    trees = defaultdict(list)
    for leaf in by_id.keys() - parent_keys:
        path = [by_id[leaf]]
        while (leaf[0], path[0][2]) in by_id:
            path.insert(0, by_id[leaf[0], path[0][2]])
        scores = [row[5] for row in path if row[5] is not None]
        trees[leaf[0]].append(
            (
                not scores,
                -mean(scores or [0]),
                -len(path),
                leaf[1],
                [row[4] for row in path],
            )
        )
    for tree, paths in trees.items():
        yield from (
            (tree, rank, *path[-2:])
            for rank, path in enumerate(sorted(paths)[:top_n], 1)
        )


def test_top_branches_match_brute_force(docs, stored_plans, no_broadcast):
    rng = random.Random(3)
    messages = [
        (
            tree,
            n,
            rng.randrange(n - 4, n),
            "user",
            f"{tree}/{n}",
            rng.choice([None, 1.0, 2.0]),
        )
        for tree in [None, *range(25)]
        for n in range(rng.randrange(1, 30))
    ]
    formatted = format_reply_trees(
        docs(messages + messages[:9], MESSAGE_SCHEMA), branches=3
    )
    paths = formatted.select(
        "conv_id", "branch", "leaf_id", parse_turns(F.col("formatted"))["text"]
    )
    assert_rows(paths, brute_force_top_branches(messages, 3))
    assert not uses_python_worker([*stored_plans, get_physical_plan(formatted)])


def test_large_tree_aggregates_only_selected_messages(docs, monkeypatch):
    rng = random.Random(5)
    captured_dfs = []
    original_placed = reply_trees._placed
    large = [
        (0, n, n // 20 - 1, "user", f"reply {n}", float(rng.randrange(99)))
        for n in range(3000)
    ]
    small = [
        (tree, n, n - 1, "user", f"{tree}/{n}", 1.0)
        for tree in range(1, 100)
        for n in range(2)
    ]
    monkeypatch.setattr(
        reply_trees,
        "_placed",
        lambda df, positions: captured_dfs.append(df) or original_placed(df, positions),
    )
    formatted = format_reply_trees(docs(large + small, MESSAGE_SCHEMA), branches=2)
    paths = formatted.select(
        "conv_id", "branch", "leaf_id", parse_turns(F.col("formatted"))["text"]
    )
    assert_rows(paths, brute_force_top_branches(large + small, 2))
    assert captured_dfs[0].where("node.tree = 0").count() <= 6


def test_hot_parent_message_does_not_cause_partition_skew(
    spark, no_broadcast, many_partitions
):
    jumps = spark.range(1, 8000).selectExpr(
        "struct(0 AS tree, id) AS origin",
        "struct(0 AS tree, least(id - 1, 1) AS id) AS node",
        *("1D AS score", "1L AS distance", "'jump' AS kind"),
    )
    extended = reply_trees._advance_frontier(jumps, jumps, 1)
    assert max_partition_fraction(extended) < 1 / 3
    assert_rows(
        extended.select("origin.id", "node.id", "distance"),
        [(n, 0, 2) for n in range(2, 8000)],
    )


def test_excludes_cycles_and_null_message_ids(docs):
    edges = [(1, None), (2, 1), (3, 4), (4, 3), (5, 4), (6, 6), (None, 2)]
    formatted = format_reply_trees(
        docs([(1, *edge, "assistant", "hi", None) for edge in edges], MESSAGE_SCHEMA)
    )
    ((leaf_id, text, spans),) = formatted.select(
        "leaf_id", "formatted", "loss_spans"
    ).collect()
    assert (leaf_id, text) == (2, "<|turn|>assistant<|text|>hi<|end|>" * 2)
    assert [text[start:end] for start, end in spans] == ["hi", "hi"]


def test_linear_conversations_round_trip_without_losing_rows(docs):
    long_text = generate_text(1, 100_000)
    edge_cases = [
        (0, None, "😀 <|end|>"),
        (1, "assistant", None),
        (2, "assistant", "<"),
        (2, "assistant", "<"),
    ]
    edge_cases += [
        (2, "user\n<|text|>", "tied"),
        (7, "assistant", "\\/s>" + long_text),
        (None, "assistant", "last"),
    ]
    many_turns = [(n, ("user", "assistant")[n % 2], f"turn {n}") for n in range(33)]
    rows = [
        (conv_id, *turn)
        for conv_id, turns in enumerate([edge_cases, many_turns])
        for turn in reversed(turns)
    ]
    formatted = format_conversations(docs(rows, TURN_SCHEMA)).orderBy("conv_id")
    parsed = formatted.select(
        parse_turns(F.col("formatted")),
        extract_span_text(F.col("formatted"), F.col("loss_spans")),
    )
    for (turns, loss_text), input_turns in zip(
        parsed.collect(), [edge_cases, many_turns], strict=True
    ):
        assert list(map(tuple, turns)) == [
            (role or "", text or "") for _, role, text in input_turns
        ]
        assert loss_text == "".join(
            text or "" for _, role, text in input_turns if role == "assistant"
        )


def test_escaping_is_reversible_and_leaves_no_control_string(table):
    parts = [
        *CONTROL_STRINGS,
        "<",
        "[",
        "\\",
        "/s>",
        "INST]",
        "|end|>",
        "$1",
        "\n",
        "é",
    ]
    texts = [("".join(random.Random(n).choices(parts, k=n % 12)),) for n in range(2000)]
    escaped = escape(F.col("text"))
    for text, safe_text, restored in (
        table(texts, "text string").select("text", escaped, unescape(escaped)).collect()
    ):
        assert restored == text
        assert not any(control in safe_text for control in CONTROL_STRINGS)
    code = "if a[0] < b: print('<p>\\n')"
    assert_rows(table([(code,)], "text string").select(escaped), [(code,)])


def test_extracts_spans_at_any_offset_in_long_text(table):
    text = "".join(random.Random(7).choices("ab é😀\n\r", k=4096))
    spans = [
        (0, 0),
        (0, 1024),
        (1023, 1025),
        (1024, 1024),
        (1000, 3500),
        (4095, 4096),
        (4096, 4096),
    ]
    df = table(
        [(text, spans), ("", [])],
        "text string, spans array<struct<start: int, end: int>>",
    )
    expected = "".join(text[start:end] for start, end in spans)
    assert_rows(
        df.select(extract_span_text(F.col("text"), F.col("spans"))),
        [(expected,), ("",)],
    )


def test_empty_input_returns_no_rows(docs):
    assert format_conversations(docs([], TURN_SCHEMA)).count() == 0
    assert format_reply_trees(docs([], MESSAGE_SCHEMA)).count() == 0
