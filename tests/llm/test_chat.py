"""Tests for chat formatting and round-trip parsing. All conversations are synthetic."""

import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql.functions import col, concat, lit

from tests.llm import corpora
from tillwise.llm import chat, queries

CONTROL_TOKENS = [
    "<|im_start|>",
    "<|im_sep|>",
    "<|im_end|>",
    "</s>",
    "[INST]",
    "[/INST]",
]
FRAGMENTS = [
    *CONTROL_TOKENS,
    "<",
    "[",
    "\\",
    "\\\\",
    "/s>",
    "INST]",
    "|im_end|>",
    "$1",
    "\n",
    "é🛒",
]


def create_turns_df(spark, rows):
    return spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )


def expected_digests(rows) -> dict[int | None, tuple]:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    digests = {}
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        assistant_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        hashes = [
            sha256(text.encode()).hexdigest() for text in (transcript, assistant_text)
        ]
        digests[conv_id] = (len(turns), hashes[0], len(assistant_text), hashes[1])
    return digests


def actual_digests(turns) -> dict[int | None, tuple]:
    return {row.conv_id: row[1:5] for row in queries.chat_digests(turns).collect()}


def test_escapes_only_conflicting_content(spark):
    texts = ["a\\b <b>", "</s>[INST]", "<\\/s> </s>"]
    turns = create_turns_df(
        spark, [(1, turn, "assistant", text) for turn, text in enumerate(texts)]
    )
    assert [row.escape_level for row in chat.format_turns(turns).collect()] == [0, 1, 2]
    (result,) = chat.format_conversations(turns).collect()
    escaped = ["a\\b <b>", "<\\/s>[\\INST]", "<\\\\/s> <\\/s>"]
    rendered = [f"<|im_start|>assistant<|im_sep|>{text}<|im_end|>" for text in escaped]
    assert (result.formatted, result.n_escaped) == ("".join(rendered), 2)
    assert [
        result.formatted[start:][:length] for start, length in result.loss_spans
    ] == escaped


def test_adversarial_turns_round_trip_without_control_token_injection(spark):
    rng = random.Random(1)

    def generate_adversarial_text() -> str:
        return "".join(rng.choices(FRAGMENTS, k=rng.randrange(7)))

    roles = [
        "user",
        "assistant",
        "assistant",
        *(generate_adversarial_text() for _ in range(4)),
    ]
    rows = [
        (n // 4, n % 4, rng.choice(roles), generate_adversarial_text())
        for n in range(4000)
    ]
    assert actual_digests(create_turns_df(spark, rows)) == expected_digests(rows)
    token_pattern = re.compile("|".join(map(re.escape, CONTROL_TOKENS)))
    for row in chat.format_conversations(create_turns_df(spark, rows)).collect():
        assert token_pattern.findall(row.formatted) == CONTROL_TOKENS[:3] * 4


def test_handles_nulls_ties_duplicates_and_long_conversations(spark):
    rows = [
        (1, turn, "assistant", text)
        for turn, text in enumerate(corpora.EDGE_CASE_TEXTS)
    ]
    rows += [
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
        (2, 0, "user", "a"),
        (2, None, None, "z"),
    ]
    rows += [(None, 0, "assistant", "x"), (None, None, None, None)]
    rows += [(3, 0, "assistant", "<[\\ </s>" * 200_000)]
    rows += [(4, -turn, "assistant", f"turn {turn}") for turn in range(20_000)]
    turns = corpora.with_clashing_columns(create_turns_df(spark, rows))
    assert actual_digests(turns) == expected_digests(rows)


def test_handles_custom_template_and_malformed_text(spark):
    template = chat.ChatTemplate("«role»", "«says»", "«end»", reserved=())
    turns = create_turns_df(spark, [(1, 0, "user", "«end»"), (1, 1, "bot", "é«says»")])
    formatted = col("formatted")
    result = chat.format_conversations(turns, template, "bot").select(
        template.parse(formatted),
        chat.masked_text(formatted, col("loss_spans"), template),
        template.parse(concat(lit("stray"), formatted)),
    )
    assert result.first() == ([("user", "«end»"), ("bot", "é«says»")], "é«says»", [])
    with pytest.raises(ValueError, match="first character"):
        chat.ChatTemplate("<a<", "<b>", "<c>")


def test_handles_empty_input(spark):
    assert actual_digests(create_turns_df(spark, [])) == {}


def test_query_matches_reference_with_one_shuffle_and_no_python_udfs(
    spark, sample_dir, capsys
):
    turns = queries.read_table(spark, sample_dir, "conversations")
    assert actual_digests(turns) == expected_digests(turns.collect())
    queries.chat_digests(turns).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and not re.search(
        "Python|Arrow|Pandas|RDD", plan
    )
