"""Spatial checks on office coordinates: point-in-polygon validation and nearest field office lookup."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custodymart.columns import ADDRESS, LATITUDE, LONGITUDE
from custodymart.functions import is_finite
from custodymart.operators.joins import lookup_join
from custodymart.operators.nearest import nearest_join
from custodymart.operators.polygons import point_in_polygon_join
from custodymart.operators.relational import first_per_key, drop_missing
from custodymart.plans.directory.publishing import AREA_NAME, FIELD_OFFICE_SUFFIX


def check_office_areas(offices: DataFrame, areas: DataFrame) -> DataFrame:
    """Find the area that contains each geocoded sub-office and check that it matches the parent field office."""
    points = offices.filter(
        F.col("sub_office") & is_finite(LATITUDE) & is_finite(LONGITUDE)
    )
    points = points.withColumnsRenamed({LONGITUDE: "x", LATITUDE: "y"})
    polygons = drop_missing(areas, AREA_NAME).withColumnRenamed(AREA_NAME, "name")
    containing_areas = (
        point_in_polygon_join(points, polygons)
        .groupBy("x", "y")
        .agg(F.min("name").alias("containing_area"))
    )

    def remove_periods(name: Column) -> Column:
        return F.replace(name, F.lit("."))

    expected_parent = F.concat("containing_area", F.lit(FIELD_OFFICE_SUFFIX))
    status = (
        F.when(F.isnull("containing_area"), "outside")
        .when(F.isnull("field_office_name"), "no_parent")
        .when(
            remove_periods(F.col("field_office_name"))
            == remove_periods(expected_parent),
            "agrees",
        )
        .otherwise("differs")
    )
    return lookup_join(points, containing_areas, ["x", "y"]).select(
        "office_name",
        ADDRESS,
        "field_office_name",
        "containing_area",
        status.alias("status"),
    )


def find_nearest_field_offices(offices: DataFrame) -> DataFrame:
    """Find the nearest field office address for each sub-office address with valid coordinates."""
    has_valid_coordinates = F.col(LATITUDE).between(-90, 90) & F.col(LONGITUDE).between(
        -180, 180
    )
    valid_offices = drop_missing(offices, ADDRESS).filter(has_valid_coordinates)

    def select_points(condition: Column) -> DataFrame:
        return first_per_key(
            valid_offices.filter(condition), [ADDRESS], [LATITUDE, LONGITUDE]
        ).toDF("id", "lat", "lon")

    nearest = nearest_join(
        select_points(F.col("sub_office")), select_points(~F.col("sub_office"))
    )
    return nearest.withColumnsRenamed({"id": ADDRESS, "nearest": "nearest_address"})
