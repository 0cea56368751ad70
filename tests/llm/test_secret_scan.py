"""Tests for secret scanning. All keys, passwords, accounts and hosts here are synthetic."""

import random
import re
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from fleetfeed.llm.secret_scan import (
    BOUNDARY,
    SECRET_PATTERNS,
    SECRET,
    find_secrets,
    redacted,
    secret_findings,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_input_preserved,
    assert_no_python_udfs,
    make_documents_df,
)
from tests.support.compare import collect_rows

ACCESS = "AKIA" + "MADEUP0" * 2
OPAQUE = "MadeUp0Value1For2Tests3"
HEX = "0123456789abcdef"

ASSIGNMENT_PATTERN = r"""(?ai:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
BASE_RULES = {
    "assign": (ASSIGNMENT_PATTERN, 12),
    "access": ("(AKIA[A-Z0-9]+)", 18),
    "hex": ("([0-9a-f]+)", 16),
}


def find_reference_spans(text, group=1) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span(group))
        for kind, (pattern, min_length) in BASE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def run_secret_scan(spark, rows) -> list[dict]:
    secrets_df = find_secrets(make_documents_df(spark, rows))
    masked_df = secrets_df.withColumn(
        "masked", redacted(F.col("text"), F.col("secrets"), "*")
    )
    assert_no_python_udfs(masked_df)
    return collect_rows(masked_df)


def test_secret_findings_matches_reference_regexes(spark, corpus, corpus_documents):
    result = {
        row["doc_id"]: row for row in collect_rows(secret_findings(spark, str(corpus)))
    }
    assert len(result) == len(corpus_documents)
    for doc_id, text in corpus_documents:
        spans, row = find_reference_spans(text, group=0), result[doc_id]
        expected_spans = [f"{kind}:{start}:{stop}" for kind, start, stop in spans]
        assert (
            row["base_sha256"] == sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind in BASE_RULES
        )
        assert set(expected_spans) <= set(row["spans"].split(","))


def test_reported_assignment_span_starts_at_key(spark, tmp_path, either_size):
    cases = {
        f'😀 token = "{HEX}"': "assign:2:27,hex:11:27",
        f"secret=short MY_API_KEY:{ACCESS}": "assign:16:42,access:24:42",
        f"{HEX}apikey=madeUpForTests": "hex:0:17,assign:16:37",
    }
    make_documents_df(spark, list(enumerate(cases))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result = secret_findings(spark, str(tmp_path)).orderBy("doc_id").collect()
    for row, expected_spans in zip(result, cases.values(), strict=True):
        assert row.base_sha256 == sha256(expected_spans.encode()).hexdigest()
        assert [
            s for s in row.spans.split(",") if s.split(":")[0] in BASE_RULES
        ] == expected_spans.split(",")


def test_partner_is_identified_by_span_start_offset(spark):
    docs_df = make_documents_df(spark, [(1, f"user=bob token={OPAQUE}")])
    spans = find_secrets(docs_df, with_keys=True).first().secrets
    assert spans == [("account", 5, 8, 9), ("assign", 9, 38, None)]


def test_weak_candidates_require_nearby_partner_in_same_scope(spark):
    cases = {
        f"just {OPAQUE}": [],
        "user = bob at https://db.example.org, host: db.example.org": [],
        f"pwd=abcd {OPAQUE}": [],
        f"😀 {ACCESS} {OPAQUE}": [("access", ACCESS), ("opaque", OPAQUE)],
        f"{ACCESS}{' ' * 200}{OPAQUE}": [("access", ACCESS), ("opaque", OPAQUE)],
        f"{ACCESS}{' ' * 201}{OPAQUE}": [("access", ACCESS)],
        f"{OPAQUE * 30}{' ' * 200}{ACCESS}": [
            ("opaque", OPAQUE * 30),
            ("access", ACCESS),
        ],
        f"{ACCESS}\n \n{OPAQUE}": [("access", ACCESS)],
        "user=bob\n[other]\npassword=abcd": [],
        "host=db:5432\nUser: 'bob'\npassword=abcd": [
            ("host", "db:5432"),
            ("account", "bob"),
            ("password", "abcd"),
        ],
        f"see https://x.example/v1 token={OPAQUE}": [
            ("url", "https://x.example/v1"),
            ("assign", OPAQUE),
        ],
        "postgres://bob:a@b:c@db.example:5432/app": [
            ("url_user", "bob"),
            ("url_password", "a@b:c"),
            ("url_host", "db.example:5432"),
        ],
        "redis://:abcd@cache.example": [
            ("url_password", "abcd"),
            ("url_host", "cache.example"),
        ],
        "ssh://bob@x.example:22 and http://x.example:80/bob@home": [],
    }
    result = {
        row["text"]: row["secrets"] for row in run_secret_scan(spark, enumerate(cases))
    }
    for text, spans in result.items():
        assert [(s["kind"], text[s["start"] : s["stop"]]) for s in spans] == cases[text]
    assert [span["partner"] for span in result[f"😀 {ACCESS} {OPAQUE}"]] == [None, 2]


def brute_force_links(
    text: str, max_gap: int
) -> list[tuple[str, int, int, int | None]]:
    """Return the expected spans and their partners by comparing all candidate pairs."""
    matches = [
        (*match.span(1), pattern)
        for pattern in SECRET_PATTERNS
        for match in re.finditer(f"{pattern.lead}({pattern.value})", text, re.ASCII)
        if len(match[1]) >= pattern.min_length
    ]
    boundaries = [start for start, _, pattern in matches if pattern.role == BOUNDARY]
    strong_spans = [
        (start, stop) for start, stop, pattern in matches if pattern.is_strong
    ]
    candidates = [
        (start, stop, pattern, sum(boundary < start for boundary in boundaries))
        for start, stop, pattern in sorted(matches, key=lambda match: match[0])
        if pattern.role != BOUNDARY
        and (
            pattern.is_strong
            or not any(a <= start and stop <= b for a, b in strong_spans)
        )
    ]
    spans = []
    for start, stop, pattern, scope in candidates:
        partners = [
            (gap, a)
            for a, b, other_pattern, other_scope in candidates
            if other_scope == scope
            and (pattern.role == SECRET) != (other_pattern.role == SECRET)
            and 0 <= (gap := max(a - stop, start - b)) <= max_gap
        ]
        if pattern.is_strong or partners:
            spans.append(
                (
                    pattern.name,
                    start,
                    stop,
                    None if pattern.is_strong else min(partners)[1],
                )
            )
    return spans


@pytest.mark.parametrize("reach", [7, 60])
def test_interval_join_matches_brute_force(spark, reach):
    rng = random.Random(reach)
    fragments = [
        ACCESS,
        OPAQUE,
        HEX,
        "user=bob",
        "pwd: abcd",
        f"token={OPAQUE}",
        "host=db:5432",
    ]
    fragments += [
        "https://x.example/",
        "ftp://bob:abcd@x.example",
        "\n\n",
        "\n[next]\n",
        "é" * 25,
    ]
    fragments += [" ", "\n", " 😀 "] * 3
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(40)))) for n in range(500)
    ]
    result = collect_rows(find_secrets(make_documents_df(spark, rows), reach))
    for row in result:
        spans = [tuple(span.values()) for span in row["secrets"]]
        assert spans == brute_force_links(row["text"], reach)
    reported_kinds = {span["kind"] for row in result for span in row["secrets"]}
    assert reported_kinds == {
        pattern.name for pattern in SECRET_PATTERNS if pattern.role != BOUNDARY
    }


def generate_fuzz_documents() -> list[tuple[int, str]]:
    rng = random.Random(7)
    fragments = [
        "token",
        "PassWd",
        "api_key",
        "ſecret",
        "AKIA",
        ACCESS,
        HEX,
        OPAQUE,
        *"==: \"'\né😀a",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(25))))
        for n in range(100, 700)
    ]
    return [*rows, (700, f"é {HEX} user=bob " * 5000), (701, f"\ufeff{HEX}\ufeff")]


@pytest.mark.parametrize(
    "rows",
    [EDGE_CASE_DOCUMENTS + generate_fuzz_documents() * 2, []],
    ids=["odd", "empty"],
)
def test_base_spans_and_redaction_on_edge_case_rows(spark, rows):
    result = run_secret_scan(spark, rows)
    assert_input_preserved(result, rows)
    for row in result:
        spans = [(span["kind"], span["start"], span["stop"]) for span in row["secrets"]]
        assert [
            span for span in spans if span[0] in BASE_RULES
        ] == find_reference_spans(row["text"])
        masked_offsets = {
            offset for _, start, stop in spans for offset in range(start, stop)
        }
        masked_text = "".join(
            "*" if n in masked_offsets else c for n, c in enumerate(row["text"] or "")
        )
        assert row["masked"] == (row["text"] and re.sub(r"\*+", "*", masked_text))
