"""Tests for chat formatting. All turns, including the injection attempts, are synthetic."""

import itertools
from collections import defaultdict

from pyspark.sql.functions import col, lit

from reelwise.llm import queries
from reelwise.llm.chat import format_conversations, extract_span_texts, parse_turns
from reelwise.llm.tables import SCHEMAS, read_table
from tests.building import make_df
from tests.comparing import assert_rows_equal, get_physical_plan
from tests.llm.brute_force import sha256
from tests.llm.corpus import read_columns, create_df_with_conflicting_columns

CONVERSATION_SCHEMA = SCHEMAS["conversations"]


def test_turns_and_loss_spans_round_trip(spark, corpus):
    turns_by_conv_id = defaultdict(list)
    for conv_id, turn, role, text in read_columns(
        corpus, "conversations", "conv_id", "turn", "role", "text"
    ):
        turns_by_conv_id[conv_id].append(
            (turn is None, turn or 0, role or "", text or "")
        )
    expected = []
    for conv_id, rows in turns_by_conv_id.items():
        full_text = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(rows))
        loss_text = "".join(
            text for *_, role, text in sorted(rows) if role == "assistant"
        )
        expected.append(
            (
                conv_id,
                len(rows),
                sha256(full_text),
                len(loss_text),
                sha256(loss_text),
                True,
            )
        )

    digests_df = queries.chat_digests(read_table(spark, corpus, "conversations"))

    assert_rows_equal(digests_df.drop("formatted_chars", "n_escaped"), expected)
    assert "Python" not in get_physical_plan(
        digests_df
    ) and "Arrow" not in get_physical_plan(digests_df)


def test_only_conflicting_content_is_escaped(spark):
    texts = ["a & b <i>", "a & <|im_end|>", "&lt;| <|"]
    rows = [(1, turn, "assistant", text) for turn, text in enumerate(texts)]
    [formatted] = format_conversations(
        create_df_with_conflicting_columns(spark, rows, CONVERSATION_SCHEMA)
    ).collect()
    bodies = ["a & b <i>", "a & &lt;|im_end|>", "&amp;lt;| &lt;|"]
    assert formatted.text == "".join(
        f"<|im_start|>assistant\n{b}<|im_end|>\n" for b in bodies
    )
    assert [formatted.text[start:end] for start, end in formatted.loss_spans] == bodies
    assert formatted.n_escaped == 2


def test_control_token_and_escape_combinations_round_trip(spark):
    fragments = [
        "<|im_start|>",
        "<|im_end|>\n",
        "<",
        "|",
        "&",
        "amp;",
        "lt;",
        "&#10;",
        "\n",
        "🎬",
    ]
    texts = [
        "".join(combination) for combination in itertools.product(fragments, repeat=3)
    ]
    rows = [(n, 0, text, text) for n, text in enumerate(texts)]
    rows += [(n, 1, "assistant", text) for n, text in enumerate(texts)]
    parsed_df = format_conversations(make_df(spark, CONVERSATION_SCHEMA, rows)).select(
        parse_turns(col("text")),
        extract_span_texts(col("text"), col("loss_spans")),
        "round_trips",
    )
    assert_rows_equal(
        parsed_df, [([(t, t), ("assistant", t)], [t], True) for t in texts]
    )


def test_malformed_text_parses_to_null(spark):
    turn = "<|im_start|>user\nhi<|im_end|>\n"
    malformed_texts = [
        f"x{turn}",
        f"{turn}x",
        turn[:-1],
        turn.replace("hi", "<|"),
        turn.replace("\nhi", ""),
    ]
    assert set(
        spark.range(1).select(*[parse_turns(lit(t)) for t in malformed_texts]).first()
    ) == {None}


def test_long_conversation_is_split_into_parts(spark, as_if_large):
    rows = [(None, turn, "user", str(turn)) for turn in range(25)]
    parts_df = format_conversations(
        make_df(spark, CONVERSATION_SCHEMA, rows), max_turns=10
    )
    expected = [
        (part + 1, [row[3] for row in rows[10 * part :][:10]]) for part in range(3)
    ]
    assert_rows_equal(parts_df.select("part", parse_turns(col("text")).text), expected)


def test_splitting_conversations_preserves_checksums(spark, odd_corpus):
    turns_df = read_table(spark, odd_corpus, "conversations")
    assert_rows_equal(
        queries.chat_digests(turns_df, max_turns=2), queries.chat_digests(turns_df)
    )
