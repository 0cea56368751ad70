from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_documents_df, generate_prose
from tests.support.compare import collect_rows

PASSAGE = generate_prose(0, 60)

# The low-quality text and the secret token are synthetic test data.
PLANTED_DOCUMENTS = {
    1: generate_prose(1, 2000),
    2: generate_prose(1, 2000),
    3: generate_prose(1, 2000) + " Yes.",
    4: generate_prose(4).upper().replace(" ", "### "),
    5: f"{generate_prose(5)}\n{PASSAGE}",
    6: f"{PASSAGE} {generate_prose(6)}",
    7: f'{generate_prose(7)} token = "madeUpForTheTest" ends.',
    8: None,
}


def make_corpus_df(spark, rows):
    """Build a corpus with the standard columns plus some that collide with operator outputs."""
    standard_cols = {
        "source": F.expr("string(doc_id % 3)"),
        "n_chars": F.length("text").cast("long"),
    }
    clashing_cols = dict.fromkeys(
        ["kept", "quality", "secrets", "n_bytes", "others"], F.lit("mine")
    )
    return make_documents_df(spark, rows).withColumns(standard_cols | clashing_cols)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path, word_tokenizer):
    docs_df = make_corpus_df(
        spark, [*PLANTED_DOCUMENTS.items(), (5, PLANTED_DOCUMENTS[5])]
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    pieces = collect_rows(
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    )

    stage_names = [name for name, _ in corpus_pipeline.STAGES[:-1]]
    stage_dfs = [spark.read.parquet(f"{tmp_path}/out/{name}") for name in stage_names]
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs)
    filtered, deduplicated, trimmed, masked = (
        sorted(collect_rows(df), key=lambda r: r["doc_id"]) for df in stage_dfs
    )
    assert [row["doc_id"] for row in filtered] == [1, 2, 3, 5, 5, 6, 7]
    assert [row["text"] for row in deduplicated] == [
        PLANTED_DOCUMENTS[n] for n in (1, 5, 6, 7)
    ]
    assert [row["text"] for row in trimmed] == [
        PLANTED_DOCUMENTS[1],
        PLANTED_DOCUMENTS[5],
        f" {generate_prose(6)}",
        PLANTED_DOCUMENTS[7],
    ]
    assert masked[:3] == trimmed[:3]
    assert masked[3]["text"] == f'{generate_prose(7)} token = "[REDACTED]" ends.'
    assert all(
        row["n_chars"] == len(row["text"]) and row["kept"] == "mine" for row in masked
    )

    n_tokens = Counter()
    for piece in pieces:
        n_tokens[piece["doc_id"]] += piece["n_tokens"]
    assert n_tokens == {
        r["doc_id"]: len(word_tokenizer.encode(r["text"])) + 1 for r in masked
    }


@pytest.mark.parametrize(
    ("number", "ids"),
    [
        (0, [1, 1, 1, -4, 2**63 - 2, None, None, 14]),
        (1, [1, 1, -4, None, 5, *range(8, 17)]),
        (2, [1, 1, 1, -4, None, None, *range(5, 17)]),
        (3, [doc_id for doc_id, _ in EDGE_CASE_DOCUMENTS]),
        (4, [doc_id for doc_id, _ in EDGE_CASE_DOCUMENTS]),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, number, ids):
    _, stage = corpus_pipeline.STAGES[number]
    result = collect_rows(
        stage(spark, make_corpus_df(spark, EDGE_CASE_DOCUMENTS), "unused")
    )
    assert Counter(row["doc_id"] for row in result if not row.get("piece")) == Counter(
        ids
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    make_corpus_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
