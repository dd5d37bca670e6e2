"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.spark import get_query_plan

# Names that collide with the operators' intermediate and output columns.
CLASHING_NAMES = (
    "row",
    "doc",
    "words",
    "rank",
    "count",
    "score",
    "shard",
    "label",
    "tokens",
    "_slice",
    "a.b",
)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    rows = list(rows)
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    return spark.createDataFrame(pa.table({"doc_id": ids, "text": texts}))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in CLASHING_NAMES})


def random_text(rng: random.Random, n_words: int, alphabet: str = "abcdefghij") -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 6))) for _ in range(n_words)
    )


def assert_native_plan(df: DataFrame) -> None:
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", get_query_plan(df))
