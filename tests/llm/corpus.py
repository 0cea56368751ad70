"""Small test corpora. All text is synthetic."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetfeed.operators.rows import local_table

Document = tuple[int | None, str | None]

# Column names that could collide with the operators' internal columns.
CLASHING_COLUMNS = (
    "row row_no id node key start place digest content words count a.b".split()
)

_SYLLABLES = "ba be do fu gé hi ka lo mü ne pa ri so ta vu ño".split()
_FUNCTION_WORDS = "the of and to in is that with".split()


def generate_prose(seed: int, n_words: int = 120) -> str:
    """Generate multi-line text from synthetic words. Different seeds share no long passages."""
    rng, sentences = random.Random(seed), []
    for start in range(0, n_words, 10):
        words = [
            (
                rng.choice(_FUNCTION_WORDS)
                if i % 3 == 1
                else "".join(rng.choices(_SYLLABLES, k=3))
            )
            for i in range(min(10, n_words - start))
        ]
        sentences.append(" ".join(words).capitalize() + rng.choice([". ", ".\n"]))
    return "".join(sentences).strip()


EDGE_CASE_DOCUMENTS: list[Document] = [
    (1, generate_prose(1)),
    (1, generate_prose(1)),
    (1, generate_prose(2)),
    (-4, generate_prose(3)),
    (2**63 - 2, generate_prose(3)),
    (None, generate_prose(4)),
    (None, generate_prose(1)),
    (None, None),
    (5, None),
    (6, ""),
    (7, " \t\r\n\x0b\x0c "),
    (8, "Word"),
    (9, "two WORDS"),
    (10, "ÀÉ İ ß ΟΔΥΣΣΕΥΣ e\u0301 ǅ ﬁ\u00a0x\u2003y\u0085z\x1c\x00"),
    (16, "😀👩\u200d👩\u200d👧 漢字 ٣½ it's WE'LL"),
    (
        11,
        "\ufeffa<|endoftext|>b <|startoftext|> <|ENDOFTEXT|><|endoftext|><|endoftext| \n\n  c",
    ),
    (12, "a" * 3000),
    (13, "ab " * 2000 + "a" * 77),
    (14, generate_prose(5, 40_000)),
    (15, "line one\n\nline one\n \nline one\r\nline one"),
]


def make_documents_df(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Build a multi-partition DataFrame of document ids and texts, plus `CLASHING_COLUMNS`."""
    df = local_table(spark, rows, "doc_id long, text string")
    return with_clashing_columns(df.repartition(3))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in CLASHING_COLUMNS))


def assert_input_preserved(result: Sequence[dict], rows: Sequence[Document]) -> None:
    """Assert that each input row appears exactly once, with its clashing columns unchanged."""
    assert Counter(row["doc_id"] for row in result) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert all(row[name] == name for row in result for name in CLASHING_COLUMNS)


def assert_no_python_udfs(df: DataFrame) -> None:
    """Assert that the physical plan runs no Python code on the executors."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas"))
