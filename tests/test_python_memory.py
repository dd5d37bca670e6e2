"""Tests that Python worker memory stays bounded regardless of partition size. All inputs are synthetic."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from custodymart.sources import decoders, markup, pages
from custodymart.sources.files import decode_files
from custodymart.sources.schemas import SCHEMAS

MEGABYTE = 1 << 20


@pytest.fixture
def bulky(spark):
    """Return a single-partition DataFrame with 12 MB of text, in a new session that no job has reconfigured."""
    return (
        spark.newSession()
        .range(0, 120, 1, 1)
        .withColumn("text", F.repeat(F.lit("x"), 100_000))
    )


def test_page_extraction_limits_arrow_batch_size(bulky, monkeypatch):
    def report_batch_sizes(batches, **_):
        for batch in batches:
            yield pa.record_batch(
                {"records": [[{"bytes": str(batch.nbytes)}]] * batch.num_rows}
            )

    monkeypatch.setattr(markup, "extract_batches", report_batch_sizes)
    monkeypatch.setattr(pages, "spread", lambda df: df)
    sizes = pages.extract_records(
        bulky.withColumnRenamed("text", "html"), ".card", {"bytes": ""}
    ).collect()
    assert len(sizes) == 120 and max(int(size) for (size,) in sizes) < 4 * MEGABYTE


def test_large_page_batch_is_sliced_without_losing_rows():
    texts = [str(i) for i in range(1_201)]
    batch = pa.record_batch(
        {"page": texts, "html": [f"<p class=card>{text}" for text in texts]}
    )
    slices = list(markup.extract_batches(iter([batch]), ".card", {"text": ""}))
    assert max(map(len, slices)) <= 500
    assert pa.Table.from_batches(slices).to_pylist() == [
        {"page": text, "records": [{"text": text}]} for text in texts
    ]


def test_file_decoding_limits_arrow_batch_size(bulky, monkeypatch):
    schema = decoders.DECODED_SCHEMA

    def report_batch_sizes(batches, **_):
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [{"row_count": batch.nbytes}] * batch.num_rows, schema
            )

    monkeypatch.setattr(decoders, "decode_batches", report_batch_sizes)
    null_columns = {
        name: F.lit(None).cast(dtype)
        for name, dtype in SCHEMAS["landed_files"].columns.items()
    }
    files_df = bulky.withColumns(
        null_columns | {"content": F.col("text").cast("binary")}
    )
    sizes = decode_files(files_df, in_place=True).decoded.select("row_count").collect()
    assert len(sizes) == 120 and max(size for (size,) in sizes) < 4 * MEGABYTE
