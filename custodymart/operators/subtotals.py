"""Exact distinct counts with subtotals."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custodymart.functions import named
from custodymart.functions.measures import count_distinct_if, total
from custodymart.operators.joins import lookup_join
from custodymart.session import checkpointed

ID_COLUMNS = ["_column", "_id"]


def count_distinct_cube(
    df: DataFrame, dimensions: Sequence[str], counts: Mapping[str, tuple[str, Column]]
) -> DataFrame:
    """Return ``grouping_level``, the ``dimensions`` and the named distinct counts for every grouping set of the cube.

    ``counts`` maps each output name to an id column and a row predicate. All id columns must have the same type.

    A plain cube shuffles every id once per grouping set. However, an id that occurs in only one cell (combination
    of dimension values) adds exactly one to each subtotal containing that cell. Those ids are pre-aggregated into
    counts, so only ids that span multiple cells need a distinct count per grouping set.
    """
    id_cols = sorted({id_col for id_col, _ in counts.values()})
    match_flags = {
        name: F.bool_or(
            predicate & (F.col("_column") == id_cols.index(id_col)) & F.isnotnull("_id")
        )
        for name, (id_col, predicate) in counts.items()
    }
    exploded = df.select("*", F.posexplode(F.array(*id_cols)).alias(*ID_COLUMNS))
    id_cells = checkpointed(
        exploded.groupBy(*ID_COLUMNS, *dimensions).agg(*named(match_flags))
    )
    multi_cell_ids = id_cells.groupBy(ID_COLUMNS).count().filter(F.col("count") > 1)
    multi_cell_ids = checkpointed(
        multi_cell_ids.select(*ID_COLUMNS, F.col("_id").alias("_scattered_id"))
    )

    pre_aggregated = (
        lookup_join(id_cells, multi_cell_ids, ID_COLUMNS)
        .groupBy(*dimensions, "_scattered_id")
        .agg(*(F.count_if(name).alias(name) for name in counts))
        .withColumns({f"_in_{name}": F.col(name) > 0 for name in counts})
    )
    subtotals = {
        name: total(F.when(F.isnull("_scattered_id"), F.col(name)))
        + count_distinct_if("_scattered_id", f"_in_{name}")
        for name in counts
    }
    cube = pre_aggregated.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("grouping_level"), *named(subtotals)
    )
    return cube.select("grouping_level", *dimensions, *counts)
