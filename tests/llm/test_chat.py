"""Tests for chat formatting. All chat turns defined here are synthetic."""

import collections
import hashlib
import itertools

from pyspark.sql import functions as F

from tallymill.llm import chat, reports
from tallymill.llm.tables import read_corpus_table
from tallymill.sources.inline import create_inline_dataframe
from tests.llm.support import EDGE_CASE_TEXTS, with_clashing_columns
from tests.support import assert_rows, get_query_plan, collect_rows

CONTROL_STRINGS = ["<s>", "</s>", "<|", "[INST]", "[/INST]"]


def make_conversations(spark, rows):
    return create_inline_dataframe(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    ).repartition(3)


def brute_force_digests(rows):
    turns_by_conv = collections.defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns_by_conv[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in turns_by_conv.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        turns_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        yield conv_id, len(turns), turns_digest, len(loss_text), loss_digest


def assert_round_trip(turns):
    actual = reports.conversation_digests(turns).drop("formatted_chars", "n_examples")
    assert_rows(
        actual,
        list(
            brute_force_digests(collect_rows(turns, "conv_id", "turn", "role", "text"))
        ),
    )


def test_expands_each_reply_into_an_example_with_its_own_loss_span(spark):
    messages = [
        ("system", "Be brief"),
        ("user", "Hi"),
        ("assistant", "Héllo"),
        ("user", "?"),
        ("assistant", "</s>"),
    ]
    turns = make_conversations(
        spark,
        [(1, turn, *row) for turn, row in enumerate([*messages, ("user", "Bye")])],
    )
    first = "<s><|system|>\nBe brief</s><|user|>\nHi</s><|assistant|>\nHéllo</s>"
    second = first + "<|user|>\n?</s><|assistant|>\n<\\/s></s>"
    replies = [(1, 3, first, 55, 60, True, False), (1, 5, second, 92, 97, True, False)]
    assert (first[55:60], second[92:97]) == ("Héllo", "<\\/s>")
    assert_rows(chat.expand_replies(turns), replies)
    unanswered = (1, 6, second + "<|user|>\nBye</s>", 113, 113, False, True)
    assert_rows(
        chat.expand_replies(turns, keep_unanswered=True), [*replies, unanswered]
    )


def test_escaping_is_reversible_and_leaves_no_control_tokens(spark):
    fragments = ["<", "[", "\\", "/", "s>", "|", "INST]", "a"]
    texts = [
        "".join(parts)
        for length in range(6)
        for parts in itertools.product(fragments, repeat=length)
    ]
    text = F.col("text")
    df = create_inline_dataframe(spark, zip(texts), "text string")
    actual = df.select(
        text,
        chat.escape_control_tokens(text).alias("safe"),
        chat.unescape_control_tokens(chat.escape_control_tokens(text)).alias("back"),
    )
    for original, escaped, unescaped in collect_rows(actual):
        assert unescaped == original and not any(
            token in escaped for token in CONTROL_STRINGS
        )
        assert escaped == original or any(
            token in original.replace("\\", "") for token in CONTROL_STRINGS
        )


def test_edge_case_rows_round_trip(spark):
    turn_roles = [(0, "user"), (1, "assistant")]
    rows = [
        (conv_id, turn, role, text)
        for conv_id, text in enumerate(EDGE_CASE_TEXTS)
        for turn, role in turn_roles
    ]
    rows += [
        (None, 0, "assistant", "no id"),
        (20, None, "user", "unnumbered"),
        (20, 1, None, "no role"),
        (20, 1, "é|>\n</s> %", "odd role"),
        (20, 1, "assistant", "tie <"),
        (20, 1, "assistant", "tie <"),
        (20, 1, "assistant", "</s> sorts first"),
        (20, 1, "assistant", "<A sorts second"),
        (21, 0, "user", "never answered"),
        (22, 0, "assistant", "long <|user|>\n" * 100_000),
    ]
    assert_round_trip(with_clashing_columns(make_conversations(spark, rows)))
    assert chat.expand_replies(make_conversations(spark, [])).isEmpty()


def test_table_round_trips_with_one_shuffle_and_no_python_udfs(spark, any_tables):
    turns = read_corpus_table(spark, any_tables, "conversations")
    assert_round_trip(turns)
    plan = get_query_plan(reports.conversation_digests(turns))
    assert plan.count(") Exchange") == 1 and not any(
        node in plan for node in ("Python", "Pandas", "Arrow")
    )
