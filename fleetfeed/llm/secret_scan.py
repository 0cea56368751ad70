"""Detect secrets in text, including multi-part credentials.

Strong patterns are reported regardless of context. Others, such as a username, a host or a
random-looking string, are harmless alone. These weak candidates are reported only if an interval
join finds a complementary match nearby in the same scope. Only built-in Spark functions are used.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetfeed.llm.support.columns import (
    pack_carry_columns,
    extract_spans,
    let,
    null_to_empty,
    read_texts,
    unpack_carry_columns,
)
from fleetfeed.session import materialize

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
BOUNDARY = "boundary"


class SecretPattern(NamedTuple):
    """A detection rule: the `lead` regex matches a prefix, and `value` matches the reported span.

    Matches are leftmost and non-overlapping; values shorter than `min_length` are then dropped.
    `clues` is an optional substring prefilter: a text with none of them cannot match and is skipped.
    """

    name: str
    role: str
    is_strong: bool
    lead: str
    value: str
    min_length: int = 1
    clues: Sequence[str] = ()


def _assignment_pattern(
    name: str, role: str, is_strong: bool, keys: str, value: str, min_length: int
) -> SecretPattern:
    prefix = rf"""(?i:{keys})["']?\x20*[:=]\x20*["']?"""
    return SecretPattern(name, role, is_strong, prefix, value, min_length, (":", "="))


_SECRET_KEYS = "password|passwd|secret|token|api_?key"
_IDENTIFIER_KEYS = "user(?:_?name)?|login|(?:client|key|account|tenant|app)[_-]?id"
_ENDPOINT_KEYS = "host(?:name)?|server|endpoint"
_HOST = r"[\w.-]++(?!://)(?::\d+)?"
_BASE64 = "[A-Za-z0-9+/]"
_RANDOM_TOKEN_LOOKAROUND = (
    f"(?<!{_BASE64})(?={_BASE64}{{20}})"
    f"(?={_BASE64}*[0-9])(?={_BASE64}*[a-z])(?={_BASE64}*[A-Z])"
)

# The username and password in a URL like scheme://user:password@host.
_URL_USER = r"""[^\s"'<>/?#@:]"""
_URL_PASSWORD = r"""[^\s"'<>/?#]+(?=@)"""

# This order breaks ties between spans with the same start offset.
SECRET_PATTERNS = (
    _assignment_pattern("assign", SECRET, True, _SECRET_KEYS, "[A-Za-z0-9+/_.=-]+", 12),
    SecretPattern("access", IDENTIFIER, True, "", "AKIA[A-Z0-9]+", 18, ["AKIA"]),
    SecretPattern("hex", SECRET, True, "", "[0-9a-f]{16,}"),
    _assignment_pattern(
        "password", SECRET, False, f"{_SECRET_KEYS}|pwd", r"""[^\s"',;]+""", 4
    ),
    SecretPattern(
        "opaque", SECRET, False, _RANDOM_TOKEN_LOOKAROUND, f"{_BASE64}+={{0,2}}"
    ),
    _assignment_pattern("account", IDENTIFIER, False, _IDENTIFIER_KEYS, r"[\w.@-]+", 2),
    _assignment_pattern("host", ENDPOINT, False, _ENDPOINT_KEYS, _HOST, 2),
    SecretPattern(
        "url",
        ENDPOINT,
        False,
        r"(?<![A-Za-z])",
        r"""[A-Za-z]++://[^\s"'<>]+""",
        1,
        ["://"],
    ),
    SecretPattern(
        "url_user",
        IDENTIFIER,
        False,
        "://",
        f"{_URL_USER}++(?=:{_URL_PASSWORD})",
        1,
        ["://"],
    ),
    SecretPattern(
        "url_password", SECRET, False, f"://{_URL_USER}*+:", _URL_PASSWORD, 1, ["://"]
    ),
    SecretPattern(
        "url_host",
        ENDPOINT,
        False,
        f"://{_URL_USER}*+:{_URL_PASSWORD}@",
        _HOST,
        1,
        ["://"],
    ),
    # A blank line or a section header like [default] starts a new scope.
    SecretPattern(
        "boundary", BOUNDARY, False, "", r"\n(?=[ \t\r]*+\n|\[[\w .-]++\][ \t\r]*+\n)"
    ),
)
STRONG_KINDS = [pattern.name for pattern in SECRET_PATTERNS if pattern.is_strong]

_SPANS_TYPE = (
    "array<struct<kind: string, start: bigint, stop: bigint, partner: bigint>>"
)


def find_secrets(
    docs: DataFrame,
    reach: int = 200,
    carry: Sequence[str] | None = None,
    with_keys: bool = False,
) -> DataFrame:
    """Add `secrets`, an array of (`kind`, `start`, `stop`, `partner`) structs sorted by start.

    Offsets are in code points. Every strong match is reported. A weak match is reported if its
    scope has a non-overlapping complementary match at most `reach` characters away; `partner` is
    the start of the nearest one. Secrets complement identifiers and endpoints, and vice versa. A
    weak match contained in a strong match is redundant and is dropped.

    A span covers only the value, which is the part to redact. `with_keys` extends the span of a
    strong assignment to the full match, starting at the key. It does not affect detection or
    linking.

    Null and empty texts have no secrets, and long texts are never truncated. Rows are scanned
    independently, so duplicate rows and null or duplicate ids need no special handling. Empty
    input returns no rows. The columns in `carry` (all by default) are passed through.
    """
    if reach < 1:
        raise ValueError("the reach must be positive")
    matches = F.concat(
        *(
            _find_matches(null_to_empty("text"), i, with_keys)
            for i in range(len(SECRET_PATTERNS))
        )
    )
    df = pack_carry_columns(docs, carry, matches=matches).withColumn(
        "row_no", F.monotonically_increasing_id()
    )
    df = materialize(df)

    candidates = _explode_candidates(df)
    strong = candidates.filter("is_strong").selectExpr(
        "row_no", "kind_no", "span_start AS start", "stop"
    )
    findings = strong.unionByName(
        _link_weak_candidates(candidates, reach), allowMissingColumns=True
    )
    sorted_spans = F.sort_array(
        F.collect_list(F.struct("start", "kind_no", "stop", "partner"))
    )
    named_spans = F.transform(
        sorted_spans,
        lambda s: F.struct(
            _pattern_attribute("name", s.kind_no), s.start, s.stop, s.partner
        ),
    )
    secrets_by_row = findings.groupBy("row_no").agg(
        named_spans.cast(_SPANS_TYPE).alias("secrets")
    )

    # Most documents have no candidates, so they bypass the join to avoid a shuffle.
    candidate_docs = (
        df.filter(_has_candidates())
        .drop("matches")
        .join(secrets_by_row, "row_no", "left")
    )
    clean_docs = df.filter(~_has_candidates()).drop("matches")
    return unpack_carry_columns(
        candidate_docs.unionByName(clean_docs, allowMissingColumns=True),
        secrets=F.coalesce("secrets", F.array().cast(_SPANS_TYPE)),
    )


def redacted(text: Column, secrets: Column, mask: str = "[REDACTED]") -> Column:
    """Replace each run of adjacent or overlapping `secrets` with `mask`. Null text stays null."""
    # Once as many spans have ended as have started, there is no secret until the next start.
    gaps = F.arrays_zip(
        F.array_prepend(F.sort_array(secrets["stop"]), 0).alias("start"),
        F.array_append(secrets["start"], F.length(text)).alias("stop"),
    )
    outer_indices = [F.lit(0), F.size(secrets)]
    segments = extract_spans(
        text,
        F.filter(gaps, lambda gap, i: (gap.start < gap.stop) | i.isin(outer_indices)),
    )
    return F.when(F.size(secrets) > 0, F.array_join(segments, mask)).otherwise(text)


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each document's secrets as `kind:start:stop`, with counts and a digest of strong ones.

    Strong spans cover the full match, so an `assign` span starts at its key.
    """

    def filter_by_kind(*names: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*names))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.stop)
        )
        return F.array_join(formatted, ",")

    return find_secrets(
        read_texts(spark, sf_dir), carry=["doc_id"], with_keys=True
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(name)).cast("long").alias(f"n_{name}")
            for name in STRONG_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*STRONG_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def _pattern_attribute(field: str, pattern_idx: Column) -> Column:
    return F.lit([getattr(pattern, field) for pattern in SECRET_PATTERNS])[pattern_idx]


def _has_candidates() -> Column:
    return F.exists(
        "matches", lambda match: _pattern_attribute("role", match.kind_no) != BOUNDARY
    )


def _find_matches(text: Column, pattern_idx: int, with_keys: bool) -> Column:
    """Return each match's value `length` and its `advance` from the end of the previous match.

    `whole_length` is the full match length if the span should include the key, and null otherwise.
    """
    pattern = SECRET_PATTERNS[pattern_idx]
    regex = f"{pattern.lead}({pattern.value})"

    def get_whole_length(segment: Column) -> Column:
        if with_keys and pattern.is_strong and pattern.lead:
            return F.length(F.regexp_extract(segment, regex, 0))
        return F.lit(None).cast("int")

    def build_match_structs(values: Column) -> Column:
        segments = F.regexp_extract_all(text, F.lit(rf"\G(?s:.*?){regex}"), 0)
        match_structs = F.transform(
            segments,
            lambda segment, i: F.struct(
                F.lit(pattern_idx).alias("kind_no"),
                i.alias("place"),
                F.length(segment).alias("advance"),
                F.length(values[i]).alias("length"),
                get_whole_length(segment).alias("whole_length"),
            ),
        )
        return F.when(F.size(values) > 0, match_structs).otherwise(F.array())

    passes_prefilter = reduce(or_, map(text.contains, pattern.clues or [""]))
    return let(
        F.when(passes_prefilter, F.regexp_extract_all(text, F.lit(regex), 1)),
        build_match_structs,
    )


def _explode_candidates(df: DataFrame) -> DataFrame:
    """Return one row per candidate, with its span, `role` and enclosing `scope`."""
    pattern_idx = F.col("kind_no")
    running_window = Window.partitionBy("row_no").rowsBetween(
        Window.unboundedPreceding, 0
    )
    pattern_window = running_window.partitionBy("row_no", "kind_no").orderBy("place")
    doc_window = running_window.orderBy("start", "kind_no")
    return (
        df.filter(_has_candidates())
        .select("row_no", F.inline("matches"))
        .repartition("row_no")
        .withColumn("stop", F.sum("advance").over(pattern_window))
        .filter(F.col("length") >= _pattern_attribute("min_length", pattern_idx))
        .withColumns(
            {
                name: _pattern_attribute(name, pattern_idx)
                for name in ("role", "is_strong")
            }
        )
        .withColumn("start", F.expr("stop - length"))
        .withColumn("scope", F.count_if(F.col("role") == BOUNDARY).over(doc_window))
        .withColumn(
            "covered_to", F.max(F.expr("if(is_strong, stop, 0)")).over(doc_window)
        )
        .filter(f"role != '{BOUNDARY}' AND (is_strong OR stop > covered_to)")
        .withColumn("span_start", F.expr("stop - coalesce(whole_length, length)"))
        .select(
            "row_no",
            "scope",
            "kind_no",
            "role",
            "is_strong",
            "span_start",
            "start",
            "stop",
        )
    )


def _link_weak_candidates(candidates: DataFrame, reach: int) -> DataFrame:
    """Return the weak candidates that have a complementary match, with its start as `partner`.

    The range join uses bins of `reach` characters, so each candidate is compared only with the few
    nearby, regardless of scope length.
    """

    def explode_bins(*positions: str) -> str:
        bin_ids = ", ".join(f"({position}) DIV {reach}" for position in positions)
        return f"explode(array_distinct(array({bin_ids}))) AS cell"

    weak = candidates.filter("NOT is_strong").selectExpr(
        "*", explode_bins(f"start - {reach}", "start", "stop", f"stop + {reach}")
    )
    others = candidates.selectExpr(
        "row_no",
        "scope",
        "struct(role, span_start, start, stop) AS other",
        explode_bins("start", "stop"),
    )
    return (
        weak.join(others, ["row_no", "scope", "cell"])
        .withColumn("gap", F.expr("greatest(other.start - stop, start - other.stop)"))
        .filter(
            f"gap BETWEEN 0 AND {reach} AND (role = '{SECRET}') != (other.role = '{SECRET}')"
        )
        .groupBy("row_no", "kind_no", "start", "stop")
        .agg(
            F.expr(
                "min(struct(gap, other.start, other.span_start)).span_start AS partner"
            )
        )
    )
