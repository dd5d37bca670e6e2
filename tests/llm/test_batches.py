import numpy as np
import pyarrow as pa

from custodymart.llm.batches import (
    BATCH_BYTES_SETTING,
    iter_bounded_slices,
    coalesce_batches,
    prefer_small_batches,
)
from custodymart.session import settings


def test_slices_cover_all_rows_and_isolate_oversized_row():
    slices = iter_bounded_slices(
        np.array([4, 6, 25, 0, 0, 0, 0, 1]), max_bytes=10, max_rows=3
    )
    assert [(row_slice.start, row_slice.stop) for row_slice in slices] == [
        (0, 2),
        (2, 3),
        (3, 6),
        (6, 8),
    ]


def test_coalesce_batches_preserves_rows_and_order():
    batches = (pa.record_batch({"n": [i]}) for i in range(5))
    assert [
        batch["n"].to_pylist() for batch in coalesce_batches(batches, min_bytes=16)
    ] == [[0, 1], [2, 3], [4]]


def test_configured_batch_size_is_not_overridden(spark):
    with settings(spark, {BATCH_BYTES_SETTING: "1000"}):
        prefer_small_batches(spark)
        assert spark.conf.get(BATCH_BYTES_SETTING) == "1000"
