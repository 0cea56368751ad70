"""Five-stage pipeline that turns raw documents into training sequences.

Each stage consumes the full output of the previous one. All stages except the last preserve their
input columns. This module is logically part of `fleetfeed.llm`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetfeed.llm.quality import assess_quality
from fleetfeed.llm.repeats.dedup import remove_duplicate_substrings
from fleetfeed.llm.secret_scan import find_secrets, redacted
from fleetfeed.llm.simhash import group_near_duplicates
from fleetfeed.llm.support.columns import quoted, read_table
from fleetfeed.llm.tokens.packing import pack_documents
from fleetfeed.session import resolve_output_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail the quality rules, including those without text."""
    return _restore_metadata(docs, assess_quality(_pack_metadata(docs)).filter("kept"))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate to exactly one row per near-duplicate group, keeping the lowest `doc_id`."""
    groups = group_near_duplicates(
        _pack_metadata(docs), shingle_words=3, max_distance=3
    )
    return _restore_metadata(docs, groups.filter("kept"))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also occur under a lower `doc_id`, and drop documents this empties."""
    deduped_df = remove_duplicate_substrings(_pack_metadata(docs)).filter(
        "n_bytes = 0 OR text != ''"
    )
    return _update_char_count(_restore_metadata(docs, deduped_df))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact all secrets. No rows are dropped, and documents without secrets are unchanged."""
    redacted_text = redacted(F.col("text"), F.col("secrets"))
    return _update_char_count(
        _restore_metadata(
            docs, find_secrets(_pack_metadata(docs)).withColumn("text", redacted_text)
        )
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document tokens into sequences, returning one row per document chunk."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("secret_scans", redact_secrets),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table and return the final result.

    Each stage writes Parquet to `<output>/<stage name>`, which the next stage reads back. `output`
    defaults to a new directory under the shared directory. Empty input produces no rows.
    """
    output_dir = resolve_output_folder(spark, output)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


def _pack_metadata(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, nesting metadata in a struct so operators can't overwrite it."""
    metadata = F.struct(*map(quoted, docs.drop("text").columns))
    return docs.select("doc_id", "text", metadata.alias("others"))


def _restore_metadata(docs: DataFrame, packed_df: DataFrame) -> DataFrame:
    """Reverse `_pack_metadata`, restoring the columns of `docs` with the updated text."""
    return packed_df.select("text", "others.*").select(*map(quoted, docs.columns))


def _update_char_count(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.coalesce(F.length("text"), "n_chars"))
