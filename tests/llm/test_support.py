import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetfeed.llm.language_model.scoring import document_scores
from fleetfeed.llm.repeats.dedup import repeat_removals
from fleetfeed.llm.support import arrays, files, parcels
from fleetfeed.llm.support.linking import find_local_roots
from fleetfeed.llm.tokens.packing import packed_sequences

NON_NEGATIVE_INTS = st.integers(0, 300) | st.integers(0, 2**63 - 1)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.tuples(NON_NEGATIVE_INTS, NON_NEGATIVE_INTS), max_size=5),
        max_size=5,
    )
)
def test_pack_and_unpack_rows_round_trip(row_groups):
    columns = np.array(sum(row_groups, []), np.int64).reshape(-1, 2).T
    offsets = arrays.lengths_to_offsets([*map(len, row_groups)])
    actual_columns, actual_offsets = parcels.unpack_rows(
        parcels.pack_rows(offsets, *columns), 2
    )
    assert (actual_columns.tolist(), actual_offsets.tolist()) == (
        columns.tolist(),
        offsets.tolist(),
    )


def test_rebatch_by_bytes_limits_batch_size_and_preserves_rows():
    values = [b"a" * 30, None, b"", b"b" * 500, b"c" * 30, b"d" * 30, b"e" * 30]
    batches = (
        pa.record_batch({"text": chunk})
        for chunk in (values[:1], values[1:5], values[5:])
    )
    rebatched = [
        batch["text"].to_pylist()
        for batch in parcels.rebatch_by_bytes(batches, "text", 80)
    ]
    assert rebatched == [values[:3], values[3:4], values[4:5], values[5:]]


def test_long_path_graph_has_single_root():
    path = np.random.default_rng(1).permutation(1000)
    assert find_local_roots(1001, path[1:], path[:-1]).tolist() == [0] * 1000 + [1000]


def test_file_write_is_atomic_across_failures_and_retries(tmp_path):
    uri = (tmp_path / "folder" / "file").as_uri()
    for _ in range(2):
        with files.published(uri) as stream:
            stream.write(b"whole")
    with pytest.raises(InterruptedError), files.published(uri) as stream:
        stream.write(b"half")
        raise InterruptedError
    assert files.memory_map_file(uri).tobytes() == b"whole"


@pytest.mark.parametrize("job", [document_scores, repeat_removals, packed_sequences])
def test_results_are_unchanged_after_shuffle_output_loss(spark, corpus, job):
    result_df = job(spark, str(corpus))
    expected = sorted(result_df.collect())
    spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker().removeOutputsOnExecutor(
        "driver"
    )
    assert sorted(result_df.collect()) == expected
