"""Column expressions for documents and helpers for passing input columns through an operator."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from a corpus directory."""
    return spark.read.parquet(f"{str(corpus_dir).rstrip('/')}/{name}.parquet")


def read_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read `doc_id` and `text` from a corpus's documents table."""
    return read_table(spark, corpus_dir, "documents").select("doc_id", "text")


def quoted(name: str) -> str:
    """Escape and backtick-quote a column name so Spark parses it as a single identifier."""
    return f"`{name.replace('`', '``')}`"


def null_to_empty(name: str) -> Column:
    """Cast a column to string and replace nulls with the empty string."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def text_bytes() -> Column:
    """Return the `text` column as UTF-8 bytes, treating null as empty."""
    return null_to_empty("text").cast("binary")


def pack_carry_columns(
    df: DataFrame, carry_cols: Sequence[str] | None = None, **columns: Column
) -> DataFrame:
    """Nest `carry_cols` (default: all columns) in a `row` struct and add the working `columns`.

    Nesting prevents name collisions between the caller's columns and the operator's.
    """
    aliased_cols = (column.alias(name) for name, column in columns.items())
    return df.select(F.struct(*(carry_cols or ["*"])).alias("row"), *aliased_cols)


def unpack_carry_columns(df: DataFrame, *names: str, **columns: Column) -> DataFrame:
    """Flatten the `row` struct and add `names` and `columns`, replacing fields of the same name."""
    result_cols = {name: F.col(name) for name in names} | columns
    carry_cols = (
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_cols
    )
    return df.select(
        *(F.col("row")[name].alias(name) for name in carry_cols),
        *(column.alias(name) for name, column in result_cols.items()),
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` only once even if it is referenced repeatedly."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def extract_spans(text: Column, spans: Column) -> Column:
    """Extract a substring of `text` for each struct of `start` and `stop` code point offsets.

    `substring` scans UTF-8 from the beginning on every call. Fixed-width UTF-32 allows direct
    indexing, which keeps extraction linear for long texts with many spans.
    """

    def extract_span(utf32: Column, span: Column) -> Column:
        span_bytes = F.substring(
            utf32, 4 * span["start"] + 1, 4 * (span["stop"] - span["start"])
        )
        return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), span_bytes), "UTF-32")

    return let(
        F.encode(text, "UTF-32"),
        lambda utf32: F.transform(spans, lambda span: extract_span(utf32, span)),
    )
