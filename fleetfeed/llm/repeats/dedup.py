"""Exact substring deduplication across a corpus.

1. Deduplicate identical texts, using the earliest document as the canonical one.
2. Shuffle only the anchors (see `fragments`) to find those shared by at least two distinct texts.
   A window with any other anchor cannot be a duplicate.
3. Partition fragments with shared anchors by anchor, so identical windows land in the same shard.
4. Build a suffix array per shard to find the windows that occur in an earlier document.
5. Join the duplicate spans back to their documents and remove them.

Hashes only determine where bytes are compared. Duplicates are always confirmed byte by byte.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetfeed.llm.repeats import fragments, induced_sort, shard
from fleetfeed.llm.repeats.fragments import FRAGMENTS_SCHEMA, SPANS_SCHEMA
from fleetfeed.llm.support import arrays, parcels
from fleetfeed.llm.support.columns import (
    pack_carry_columns,
    quoted,
    read_texts,
    text_bytes,
    unpack_carry_columns,
)
from fleetfeed.llm.support.tasks import (
    make_arrow_udf,
    checkpoint_and_clean_shuffles,
    map_batches,
)
from fleetfeed.operators.lookup import LookupTable
from fleetfeed.operators.rows import project_once
from fleetfeed.operators.skew import find_hot_keys
from fleetfeed.session import (
    materialize,
    materialize_with_metrics,
    get_shuffle_partitions,
)

# Bytes of text per batch within a task, and bytes of text per anchor bucket.
BYTES_AT_ONCE = 1 << 22
BYTES_PER_BUCKET = 1 << 23

# An anchor seen this many times in one batch is marked as shared map-side, to avoid bucket skew.
HOT_ANCHOR_FACTOR = 8

# Sorting a shard takes about twenty times its size in spill space, so shards are kept small.
SHARDS_PER_PARTITION = 2

# State of a (text, anchor) pair in a bucket: not known to be shared, shared, or already emitted.
_UNDECIDED, _SHARED, _ANSWERED = range(3)

_DOCUMENT_KEY = ["place", "text_key"]
_ANCHOR_BUCKETS_SCHEMA = pa.schema(
    {"bucket": pa.int64(), "text_keys": pa.list_(pa.int64()), "anchors": pa.binary()}
)
_REMOVAL_RESULT_TYPE = pa.struct(
    {
        "kept_bytes": pa.binary(),
        "kept_text": pa.string(),
        "removed": pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()})),
    }
)


def remove_duplicate_substrings(
    docs: DataFrame, min_length: int = 50, block: int = induced_sort.BLOCK
) -> DataFrame:
    """Remove every `min_length`-byte substring also found in a document with a smaller `doc_id`.

    Substrings are matched against the original input and never cross documents. Replaces `text`
    with the remaining text, dropping partially removed characters. Adds `kept_bytes` (the exact
    remaining bytes), `n_bytes` (the original size) and `removed` (the merged spans removed, as
    `start` and `stop`). `block` is the number of suffixes a task sorts at a time and does not
    affect the result. `docs` is scanned four times, so it should be materialized.

    A null text is treated as empty and stays null. Texts are never truncated. Rows with the same
    id, such as duplicate rows, are not deduplicated against each other. A null id is treated as
    the largest possible id. Empty input returns no rows. Other columns are passed through.
    """
    if not 8 <= min_length <= induced_sort.MAX_DEPTH:
        raise ValueError(
            f"repeats can be from 8 to {induced_sort.MAX_DEPTH} bytes long"
        )
    rows = pack_carry_columns(
        docs,
        [quoted(name) for name in docs.drop("text").columns],
        place=F.coalesce(F.col("doc_id").cast("long"), F.lit(shard.NO_DOCUMENT)),
        has_text=F.col("text").isNotNull(),
        content=text_bytes(),
        digest=F.unhex(F.sha2(text_bytes(), 256)),
    ).withColumns(
        {"text_key": F.xxhash64("digest"), "n_bytes": F.length("content").cast("long")}
    )

    texts = rows.filter(F.col("n_bytes") >= min_length)
    doc_metadata, metrics = materialize_with_metrics(
        texts.select(*_DOCUMENT_KEY, "digest", "n_bytes"), n_bytes=F.sum("n_bytes")
    )
    canonical_docs = materialize(
        doc_metadata.groupBy("digest", "text_key").agg(
            F.min("place").alias("place"), F.count("*").alias("n")
        )
    )
    duplicate_lookup = LookupTable.of(
        canonical_docs.filter("n > 1").selectExpr("digest", "place AS first")
    )
    duplicate_doc_spans = (
        duplicate_lookup.attach(doc_metadata, ["digest"], "inner", spread_by="place")
        .filter("place > first")
        .selectExpr(*_DOCUMENT_KEY, "0L AS start", "n_bytes AS stop")
        .distinct()
    )

    shared_anchors = _find_shared_anchors(texts, metrics["n_bytes"] or 0, min_length)
    candidates = checkpoint_and_clean_shuffles(
        canonical_docs.select(*_DOCUMENT_KEY).join(shared_anchors, "text_key")
    )
    spans = _find_repeated_spans(texts, candidates, min_length, block).unionByName(
        duplicate_doc_spans
    )
    spans_by_doc = checkpoint_and_clean_shuffles(
        spans.groupBy(*_DOCUMENT_KEY).agg(
            F.expr("collect_list(shiftleft(start, 32) | stop) AS cuts")
        )
    )

    remove_spans_udf = make_arrow_udf(
        docs.sparkSession, _remove_spans, _REMOVAL_RESULT_TYPE
    )
    udf_input = F.struct(F.expr("if(cuts IS NULL, NULL, content) AS content"), "cuts")
    kept_bytes = F.coalesce("cut.kept_bytes", "content")
    with_spans = rows.join(spans_by_doc.hint("merge"), _DOCUMENT_KEY, "left")
    return unpack_carry_columns(
        with_spans.select("*", project_once({"cut": remove_spans_udf(udf_input)})),
        "n_bytes",
        text=F.when(
            F.col("has_text"), F.coalesce("cut.kept_text", kept_bytes.cast("string"))
        ),
        kept_bytes=kept_bytes,
        removed=F.coalesce("cut.removed", F.array()),
    )


def repeat_removals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-document removal counts for duplicates of 50+ bytes, and a hash of the remainder."""
    return remove_duplicate_substrings(read_texts(spark, sf_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept_bytes) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def _find_shared_anchors(texts: DataFrame, n_bytes: int, window: int) -> DataFrame:
    """Return the `anchors` each `text_key` shares with another text. May include false positives."""
    n_buckets = max(
        math.ceil(n_bytes / BYTES_PER_BUCKET),
        get_shuffle_partitions(texts.sparkSession),
    )
    emit_anchors = partial(post_anchors, n_buckets=n_buckets, window=window)
    return (
        map_batches(
            texts.select("text_key", "content"), emit_anchors, _ANCHOR_BUCKETS_SCHEMA
        )
        .groupBy("bucket")
        .applyInArrow(compare_anchors, "text_key long, label int")
        .repartition("text_key")
        .groupBy("text_key")
        .agg(F.collect_list("label").alias("anchors"))
    )


def post_anchors(
    batches: Iterator[pa.RecordBatch], n_buckets: int, window: int
) -> Iterator[pa.RecordBatch]:
    """Pack each batch's anchors into one row per bucket for the shuffle.

    An anchor's high 32 bits select the bucket. Its low 32 bits are emitted with two flags: whether
    the anchor is hot, and whether it starts the next text in the row's `text_keys`.
    """
    for rows in parcels.rebatch_by_bytes(batches, "content", BYTES_AT_ONCE):
        batch = rows.take(np.unique(rows["text_key"], return_index=True)[1])
        runs = fragments.build_anchor_runs(
            *arrays.binary_buffers(batch["content"]), window
        )
        text_keys = batch["text_key"].to_numpy()
        label = runs.anchor.astype(np.uint32)
        order = arrays.stable_argsort(label)
        bounds = arrays.run_bounds(runs.anchor[order])
        is_hot = np.empty(len(order), bool)
        is_hot[order] = np.repeat(np.diff(bounds) >= HOT_ANCHOR_FACTOR, np.diff(bounds))
        # Send one occurrence of a hot anchor to its bucket. Salt the rest, as they are known to be shared.
        is_salted = is_hot.copy()
        is_salted[order[bounds[:-1]]] = False
        bucket_key = (runs.anchor >> 32).astype(np.int64) ^ (
            text_keys[runs.text] * is_salted
        )

        buckets, order, bounds = arrays.group_by_key(bucket_key % n_buckets)
        is_next_text = arrays.run_start_mask(runs.text[order])
        is_next_text[bounds[:-1]] = True
        source_keys = text_keys[runs.text[order[is_next_text]]]
        source_keys = arrays.list_array(
            source_keys, arrays.lengths_to_offsets(is_next_text)[bounds]
        )
        flagged_labels = (
            label[order].astype(np.int64) << 2 | is_hot[order] << 1 | is_next_text
        )
        yield pa.record_batch(
            [buckets, source_keys, parcels.pack_rows(bounds, flagged_labels)],
            _ANCHOR_BUCKETS_SCHEMA,
        )


def compare_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield (`text_key`, `label`) for a bucket's shared anchors, keeping one state entry per anchor."""
    seen_anchors = np.zeros((3, 0), np.int64)
    for batch in parcels.rebatch_by_bytes(batches, "anchors", BYTES_AT_ONCE):
        (flagged_labels,), _ = parcels.unpack_rows(batch["anchors"], 1)
        source_keys = (
            batch["text_keys"].flatten().to_numpy()[np.cumsum(flagged_labels & 1) - 1]
        )
        state = np.where(flagged_labels & 2, _SHARED, _UNDECIDED)
        entries = np.hstack([seen_anchors, [flagged_labels >> 2, source_keys, state]])
        label, text_key, state = entries.take(arrays.stable_argsort(entries[0]), axis=1)

        is_first = arrays.run_start_mask(label)
        implies_shared = (arrays.run_start_mask(text_key) & ~is_first) | (
            state != _UNDECIDED
        )
        group_ids = np.cumsum(is_first) - 1
        is_shared = (
            np.bincount(group_ids[implies_shared], minlength=len(group_ids))[group_ids]
            > 0
        )
        seen_anchors = np.stack([label, text_key, _ANSWERED * is_shared])[:, is_first]

        # Deduplicate by (text_key, label), so identical texts share one output row.
        emit_indices = np.flatnonzero(is_shared & (state != _ANSWERED))
        emit_indices = emit_indices[np.argsort(text_key[emit_indices], kind="stable")]
        emit_indices = emit_indices[
            arrays.run_start_mask(text_key[emit_indices], label[emit_indices])
        ]
        yield pa.record_batch(
            {
                "text_key": text_key[emit_indices],
                "label": label[emit_indices].astype(np.int32),
            }
        )


def _find_repeated_spans(
    texts: DataFrame, suspects: DataFrame, window: int, block: int
) -> DataFrame:
    labels = suspects.selectExpr("text_key", "explode(anchors) AS label")
    hot_keys = find_hot_keys(labels, ["label"], "text_key")
    hot_labels = (
        np.zeros(0, np.int32)
        if hot_keys is None
        else hot_keys.toArrow()["label"].to_numpy()
    )
    emit_fragments = partial(_emit_fragments, hot_labels=hot_labels, window=window)
    candidate_texts = texts.select(*_DOCUMENT_KEY, "content").join(
        suspects.hint("merge"), _DOCUMENT_KEY
    )
    shards = (
        map_batches(candidate_texts, emit_fragments, FRAGMENTS_SCHEMA)
        .repartition(
            SHARDS_PER_PARTITION * get_shuffle_partitions(texts.sparkSession), "route"
        )
        .sortWithinPartitions("route")
    )
    return map_batches(
        shards, partial(shard.repeated_spans, window=window, block=block), SPANS_SCHEMA
    )


def _emit_fragments(
    batches: Iterator[pa.RecordBatch], hot_labels: np.ndarray, window: int
) -> Iterator[pa.RecordBatch]:
    """Emit fragments with shared anchors, deduplicated in small batches and then in larger ones."""

    def deduplicate_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        canonical, duplicates = fragments.deduplicate_fragments(batch.drop_null())
        route = arrays.mix64(duplicates["place"].to_numpy()).astype(np.int32)
        duplicate_columns = [
            *duplicates.columns,
            route,
            pa.nulls(len(duplicates), pa.binary()),
        ]
        known_duplicates = batch.filter(batch["content"].is_null())
        return pa.concat_batches(
            [
                canonical,
                known_duplicates,
                pa.record_batch(duplicate_columns, FRAGMENTS_SCHEMA),
            ]
        )

    text_batches = parcels.rebatch_by_bytes(batches, "content", BYTES_AT_ONCE)
    extracted = (
        chunk
        for batch in text_batches
        for chunk in _extract_fragments(batch, hot_labels, window)
    )
    return map(
        deduplicate_batch,
        parcels.rebatch_by_bytes(
            map(deduplicate_batch, extracted), "content", 4 * BYTES_AT_ONCE
        ),
    )


def _extract_fragments(
    batch: pa.RecordBatch, hot_labels: np.ndarray, window: int
) -> Iterator[pa.RecordBatch]:
    data, offsets = arrays.binary_buffers(batch["content"])
    runs = fragments.build_anchor_runs(data, offsets, window)
    labels = pa.array(runs.anchor.astype(np.int32))
    runs = runs.take(np.asarray(pc.is_in(labels, batch["anchors"].flatten())))
    is_hot = np.isin(runs.anchor.astype(np.int32), hot_labels)

    data = np.append(data, np.zeros(window, np.uint8))
    doc_id, text_key = (batch[name].to_numpy() for name in _DOCUMENT_KEY)
    for selected_runs, should_split in (
        (runs.take(~is_hot), False),
        (runs.take(is_hot), True),
    ):
        cumulative_bytes = arrays.lengths_to_offsets(selected_runs.n_windows * window)
        for run_slice in arrays.iter_weighted_slices(
            cumulative_bytes, 2 * BYTES_AT_ONCE
        ):
            chunk = selected_runs.take(run_slice)
            if should_split:
                chunk = fragments.split_into_windows(chunk, data, window)
            start = chunk.start - offsets[chunk.text]
            stop = start + chunk.n_windows + window - 1
            span_columns = [doc_id[chunk.text], text_key[chunk.text], start, stop]
            route = chunk.anchor.astype(np.int32)
            content = fragments.extract_run_bytes(chunk, data, window)
            yield pa.record_batch([*span_columns, route, content], FRAGMENTS_SCHEMA)


def _remove_spans(documents: pa.StructArray) -> Iterator[pa.Array]:
    """Remove each document's spans, if any. A span packs its start and stop into one long."""

    def remove_from_document(
        content: bytes, packed_spans: np.ndarray
    ) -> tuple[bytes, str | None, list[tuple[int, int]]]:
        starts, stops = np.sort(packed_spans >> 32), np.sort(packed_spans & 0xFFFFFFFF)
        is_span_start = np.append(True, starts[1:] > stops[:-1])
        starts, stops = (
            starts[is_span_start].tolist(),
            stops[np.roll(is_span_start, -1)].tolist(),
        )
        kept_bytes = b"".join(
            content[a:b] for a, b in zip([0, *stops], [*starts, None], strict=True)
        )
        text = kept_bytes.decode(errors="ignore")
        repaired_text = text if len(text.encode()) < len(kept_bytes) else None
        return kept_bytes, repaired_text, list(zip(starts, stops, strict=True))

    contents, span_lists = documents.flatten()
    for row_slice in arrays.iter_weighted_slices(
        arrays.binary_buffers(contents)[1], BYTES_AT_ONCE
    ):
        pairs = zip(contents[row_slice].to_pylist(), span_lists[row_slice], strict=True)
        results = [
            text and remove_from_document(text, spans.values.to_numpy())
            for text, spans in pairs
        ]
        yield pa.array(results, _REMOVAL_RESULT_TYPE)
