"""Planar point-in-polygon join."""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custodymart.operators import wkb
from custodymart.session import checkpointed

# Pickle the WKB parser by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(wkb)

SEGMENTS_SCHEMA = (
    "array<struct<polygon: int, x1: double, y1: double, x2: double, y2: double>>"
)
BANDS_PER_DEGREE = 8


def point_in_polygon_join(points: DataFrame, shapes: DataFrame) -> DataFrame:
    """Return ``(x, y, name)`` for each polygon that covers a point, including its boundary and excluding holes.

    ``points`` has ``x`` and ``y``; ``shapes`` has ``name`` and a WKB ``geometry``. Uses ray casting: a point is
    inside if an eastward ray from it crosses the boundary an odd number of times. Boundary segments are bucketed
    into narrow latitude bands, so the test is an equi-join that compares a point only with segments in its band.
    """
    x, y, x1, y1, x2, y2 = map(F.col, ("x", "y", "x1", "y1", "x2", "y2"))
    in_y_range = (_latitude_band(y) == F.col("band")) & y.between(
        F.least(y1, y2), F.greatest(y1, y2)
    )
    join_condition = in_y_range & x.between(F.col("west"), F.greatest(x1, x2))
    cross_product = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
    on_boundary = (cross_product == 0) & (x >= F.least(x1, x2))
    crosses_ray = ((y1 > y) != (y2 > y)) & ((cross_product > 0) == (y2 > y1))
    return (
        points.select("x", "y")
        .distinct()
        .join(checkpointed(_explode_segments_by_band(shapes)), join_condition)
        .groupBy("x", "y", "name", "shape", "polygon")
        .agg(
            (
                F.bool_or(on_boundary)
                | F.bit_xor(crosses_ray.cast("int")).cast("boolean")
            ).alias("covered")
        )
        .filter("covered")
        .select("x", "y", "name")
    )


def _explode_segments_by_band(shapes: DataFrame) -> DataFrame:
    segments = F.udf(wkb.border_segments, SEGMENTS_SCHEMA, useArrow=True)("geometry")
    return (
        shapes.select("name", "geometry")
        .distinct()
        .select("name", F.sha1("geometry").alias("shape"), segments.alias("border"))
        .select(
            "name",
            "shape",
            F.array_min("border.x1").alias("west"),
            F.inline_outer("border"),
        )
        .withColumn(
            "band",
            F.explode(
                F.sequence(_latitude_band(F.col("y1")), _latitude_band(F.col("y2")))
            ),
        )
    )


def _latitude_band(y: Column) -> Column:
    """Return the band index of ``y``, clamping it to [-90, 90] to bound the number of bands per segment."""
    return F.floor(F.greatest(F.least(y, F.lit(90.0)), F.lit(-90.0)) * BANDS_PER_DEGREE)
