"""Tests for chat formatting. All chat turns are synthetic."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from fleetfeed.llm.chat_format import (
    ChatTemplate,
    digest_conversations,
    format_conversations,
)
from fleetfeed.operators.rows import local_table
from tests.llm.corpus import (
    assert_no_python_udfs,
    generate_prose,
    with_clashing_columns,
)
from tests.support.archives import read_table
from tests.support.compare import group_rows, collect_rows

SCHEMA = "conv_id long, turn long, role string, text string"
CUSTOM_TEMPLATE = ChatTemplate("<|start|>", "<|sep|>\n", "<|end|>$")


def make_turns_df(spark, rows):
    return with_clashing_columns(local_table(spark, rows, SCHEMA).repartition(3))


def assert_round_trip(spark, rows, template=ChatTemplate()):
    expected = {}
    for conv_id in {row[0] for row in rows}:
        turns = [
            (t is None, t or 0, r or "", x or "") for c, t, r, x in rows if c == conv_id
        ]
        full_text = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        digests = (sha256(text.encode()).hexdigest() for text in (full_text, loss_text))
        expected[conv_id] = (len(turns), len(loss_text), *digests)
    result = digest_conversations(make_turns_df(spark, rows), template)
    assert_no_python_udfs(result)
    columns = "n_turns", "loss_chars", "turns_sha256", "loss_sha256"
    assert {
        row["conv_id"]: tuple(map(row.get, columns)) for row in collect_rows(result)
    } == expected


def test_escapes_only_conflicting_turns(spark):
    rows = [
        (1, 2, "assistant", "a</s>"),
        (1, 1, "user", r"<b> \ [x]"),
        (1, 3, "user", r"<\/s>"),
    ]
    assert collect_rows(format_conversations(make_turns_df(spark, rows))) == [
        {
            "conv_id": 1,
            "part": 0,
            "formatted": r"[INST]user[/INST]<b> \ [x]</s>"
            r"[INST]assistant[/INST]a<\/s></s>"
            r"[INST]user[/INST]<\\/s></s>",
            "loss_spans": [{"start": 52, "stop": 58}],
            "n_escaped": 2,
        }
    ]


def test_sample_conversations_round_trip(spark, corpus):
    assert_round_trip(
        spark, [tuple(row.values()) for row in read_table(corpus, "conversations")]
    )


@pytest.mark.parametrize("template", [ChatTemplate(), CUSTOM_TEMPLATE])
def test_adversarial_roles_and_texts_round_trip(spark, template):
    rng, controls = random.Random(2), list(vars(template).values())
    fragments = [
        *controls,
        *(c[0] for c in controls),
        *(c[1:] for c in controls),
        *"\\\\\n😀\ufeff$1",
    ]

    def fuzz_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    rows = [
        (n % 60, n % 7, rng.choice(["assistant", fuzz_text()]), fuzz_text())
        for n in range(1500)
    ]
    assert_round_trip(spark, rows, template)


def test_handles_edge_case_rows(spark):
    rows = [
        (1, 0, "user", None),
        (1, 1, "assistant", ""),
        (1, None, "assistant", "last"),
        (1, 2, None, "no role"),
        (1, 2, "assistant", "tie"),
        (1, 2, "assistant", "tie"),
        (None, 0, "tool", "no conversation"),
        (2, 0, "assistant", generate_prose(1, 100_000) + "</s>"),
        *((3, turn, "assistant", f"é{turn}") for turn in range(5000)),
    ]
    assert_round_trip(spark, rows)
    assert_round_trip(spark, [])


def test_concatenated_parts_match_unsplit_conversation(spark):
    df = make_turns_df(
        spark, [(1, turn, "assistant", f"[INST]{turn}") for turn in (*range(25), None)]
    )
    (unsplit,) = collect_rows(format_conversations(df, turns_per_part=None))
    parts = group_rows(
        collect_rows(format_conversations(df, turns_per_part=10)), "part"
    )
    assert (
        "".join(parts[n][0]["formatted"] for n in (0, 1, 2, None))
        == unsplit["formatted"]
    )


def test_parse_returns_null_for_malformed_input(spark):
    turn = "[INST]a[/INST]b</s>"
    malformed = [
        "x",
        "x" + turn,
        turn + "x",
        turn[:-4],
        turn + "</s>",
        "[/INST]a[INST]b</s>",
    ]
    df = local_table(spark, [[text] for text in malformed], "text string")
    assert df.filter(ChatTemplate().parse(F.col("text")).isNotNull()).isEmpty()


@pytest.mark.parametrize("controls", ["<a> <a> <b>", "## <a> <b>", "< [a] {b}"])
def test_rejects_ambiguous_templates(controls):
    with pytest.raises(ValueError, match="control strings"):
        ChatTemplate(*controls.split())
