"""Exact geospatial nearest-neighbour join for any number and spatial distribution of points."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custodymart.functions.geo import great_circle_km, unit_vector, z_order
from custodymart.operators.joins import lookup_join
from custodymart.operators.ordered import SUM, earlier, scan_table
from custodymart.operators.relational import first_per_key
from custodymart.session import checkpointed

AXES = ("x", "y", "z")
FAN_OUT_BITS = 4
# Unit-sphere tolerance (about 6 mm on Earth). Prevents rounding errors from pruning a box that holds a tied target.
ROUNDING_ALLOWANCE = 1e-9


def nearest_join(points_df: DataFrame, targets_df: DataFrame) -> DataFrame:
    """Return ``nearest`` (the closest target's ID, smallest on ties) and ``distance_km`` for each point.

    Both inputs need a unique ``id``, ``lat`` and ``lon``. Both output columns are null if there are no targets.

    Targets are sorted along a Z-order curve and packed into a tree of bounding boxes with a fan-out of 16
    (a packed R-tree). Points traverse the tree with one equi-join per level, pruning boxes that cannot contain
    anything closer than the best target so far. Boxes are packed by count rather than by area, so dense
    regions cost no more than sparse ones.
    """
    points_df = checkpointed(
        points_df.withColumns(dict(zip(AXES, unit_vector("lat", "lon"))))
    )
    targets_df = _index_by_z_order(targets_df)
    max_index = max(targets_df.count() - 1, 0)
    top_level = max(max_index.bit_length() - 1, 0) // FAN_OUT_BITS

    top_boxes = F.sequence(
        F.lit(0).cast("long"), F.lit(max_index >> (top_level * FAN_OUT_BITS))
    )
    candidates_df = points_df.withColumn("best_known", F.lit(float("inf"))).withColumn(
        "box", F.explode(top_boxes)
    )
    join_key = "box"
    for level in range(top_level, 0, -1):
        expanded_df = lookup_join(
            candidates_df,
            _with_parent(_build_bounding_boxes(targets_df, level)),
            [join_key],
            "inner",
        )
        candidates_df = _prune_boxes(expanded_df).select(
            *points_df.columns, "best_known", F.col("box").alias("parent")
        )
        join_key = "parent"

    leaves_df = lookup_join(
        candidates_df,
        _with_parent(targets_df.withColumnRenamed("number", "box")),
        [join_key],
    )
    pruned_df = leaves_df.filter(
        F.isnull("nearest") | _within_upper_bound(_distance_to_member())
    )
    distance = great_circle_km(
        *map(F.col, ("lat", "lon", "target_lat", "target_lon"))
    ).alias("distance_km")
    return first_per_key(pruned_df, ["id"], [distance, "nearest"]).select(
        "id", "nearest", "distance_km"
    )


def _index_by_z_order(targets_df: DataFrame) -> DataFrame:
    """Deduplicate targets by location, adding 3D coordinates and a zero-based index (``number``) in Z-order."""
    locations_df = targets_df.groupBy(
        F.col("lat").alias("target_lat"), F.col("lon").alias("target_lon")
    )
    locations_df = locations_df.agg(F.min("id").alias("nearest")).withColumn(
        "curve", z_order("target_lat", "target_lon")
    )
    indexed_df = scan_table(
        locations_df, ["curve", "nearest"], {"number": earlier(SUM, F.lit(1))}
    )
    coord_cols = {
        f"member_{axis}": value
        for axis, value in zip(AXES, unit_vector("target_lat", "target_lon"))
    }
    return checkpointed(
        indexed_df.fillna({"number": 0}).withColumns(coord_cols).drop("curve")
    )


def _build_bounding_boxes(targets_df: DataFrame, level: int) -> DataFrame:
    """Return each box's bounds and the coordinates of a representative target from the middle of its index range."""
    bits = level * FAN_OUT_BITS
    # Flipping this bit sorts the middle target first. A box at most half full falls back to its first target.
    middle_first_key = F.col("number").bitwiseXOR(1 << (bits - 1))
    agg_exprs = []
    for axis in AXES:
        coord_col = f"member_{axis}"
        agg_exprs += [
            F.min(coord_col).alias(f"low_{axis}"),
            F.max(coord_col).alias(f"high_{axis}"),
            F.min_by(coord_col, middle_first_key).alias(coord_col),
        ]
    return targets_df.groupBy(F.shiftright("number", bits).alias("box")).agg(*agg_exprs)


def _with_parent(boxes_df: DataFrame) -> DataFrame:
    return boxes_df.withColumn("parent", F.shiftright("box", FAN_OUT_BITS))


def _prune_boxes(candidates_df: DataFrame) -> DataFrame:
    """Drop boxes whose minimum distance to the point exceeds the distance to the closest known target."""
    min_distance = _euclidean_norm(
        [
            F.col(axis) - F.least(F.greatest(axis, f"low_{axis}"), f"high_{axis}")
            for axis in AXES
        ]
    )
    is_within_bound = _within_upper_bound(F.col("to_edge"))
    return (
        candidates_df.withColumn("to_edge", min_distance)
        .filter(is_within_bound)
        .withColumn(
            "best_known",
            F.min(F.least("best_known", _distance_to_member())).over(
                Window.partitionBy("id")
            ),
        )
        .filter(is_within_bound)
    )


def _within_upper_bound(distance: Column) -> Column:
    return distance <= F.col("best_known") + ROUNDING_ALLOWANCE


def _distance_to_member() -> Column:
    return _euclidean_norm([F.col(axis) - F.col(f"member_{axis}") for axis in AXES])


def _euclidean_norm(vector: list[Column]) -> Column:
    return F.sqrt(reduce(add, (component * component for component in vector)))
