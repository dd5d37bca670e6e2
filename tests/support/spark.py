"""Build small test inputs and inspect query plans."""

from __future__ import annotations

import io
from contextlib import redirect_stdout
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from custodymart.sources.schemas import SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def _build_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    columns = SCHEMAS[name].columns
    assert all(row.keys() <= columns.keys() for row in rows)
    return pa.Table.from_pylist(
        rows,
        pa.schema([(column, ARROW_TYPES[dtype]) for column, dtype in columns.items()]),
    )


def table(spark: SparkSession, name: str, *rows: dict) -> DataFrame:
    """Create a DataFrame with the named source table's schema. Omitted columns default to null."""
    return spark.createDataFrame(
        _build_arrow_table(name, list(rows)), SCHEMAS[name].ddl
    )


def write_tables(output_dir: Path, **tables: list[dict]) -> str:
    """Write source tables to ``output_dir`` as Parquet files and return the directory path."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(_build_arrow_table(name, rows), output_dir / f"{name}.parquet")
    return str(output_dir)


def stint(
    stint_id: str | None,
    book_in: str | None,
    hours: float | None,
    code: str | None = "AHOLD",
    **overrides,
) -> dict:
    """Build a stint row that is not flagged as a duplicate and lasts ``hours`` (still open if None)."""
    start = datetime.fromisoformat(book_in) if book_in else None
    return {
        "stint_id": stint_id,
        "unique_identifier": f"person {stint_id}",
        "book_in_date_time": start,
        "book_out_date_time": None if hours is None else start + timedelta(hours=hours),
        "detention_facility_code": code,
        "likely_duplicate": False,
        "published_at": datetime(2025, 8, 1),
        **overrides,
    }


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()
