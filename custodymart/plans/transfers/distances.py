"""Transfer distances per stay."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custodymart.columns import BOOK_IN, FACILITY_CODE, STAY_ID
from custodymart.functions.geo import great_circle_km
from custodymart.operators.joins import lookup_join, with_group_totals
from custodymart.operators.relational import first_per_key
from custodymart.plans.transfers.moves import visits


def compute_stay_distances(stints: DataFrame, locations: DataFrame) -> DataFrame:
    """For each stay with a transfer, compute total km travelled and the farthest and final km from its first facility.

    Each facility is located at its lowest valid (latitude, longitude) pair. A transfer to or from a facility
    without valid coordinates is counted as unmeasured.
    """
    valid_locations_df = locations.filter(
        F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    )
    coordinates_df = first_per_key(
        valid_locations_df,
        [FACILITY_CODE],
        [F.struct("latitude", "longitude").alias("here")],
    )
    geocoded_df = lookup_join(visits(stints), coordinates_df, [FACILITY_CODE])
    geocoded_df = lookup_join(
        geocoded_df, coordinates_df.toDF("came_from", "before"), ["came_from"]
    )
    geocoded_df = with_group_totals(
        geocoded_df,
        [STAY_ID],
        F.min(F.struct(BOOK_IN, FACILITY_CODE, "here")).alias("first"),
    )

    def distance_km_from(origin_col: str) -> Column:
        return great_circle_km(
            *(
                F.col(point_col)[axis]
                for point_col in (origin_col, "here")
                for axis in ("latitude", "longitude")
            )
        )

    distances_df = geocoded_df.withColumns(
        {"leg": distance_km_from("before"), "km": distance_km_from("first.here")}
    )
    last_visit = F.max(F.struct(BOOK_IN, FACILITY_CODE, "km"))
    farthest_visit = F.min(
        F.when(F.isnotnull("km"), F.struct(-F.col("km"), FACILITY_CODE, "km"))
    )
    stays_df = distances_df.groupBy(STAY_ID).agg(
        F.min(F.col("first")[FACILITY_CODE]).alias("first_code"),
        last_visit[FACILITY_CODE].alias("last_code"),
        F.count("came_from").alias("transfers"),
        (F.count("came_from") - F.count("leg")).alias("unmeasured_transfers"),
        F.sum("leg").alias("total_km"),
        last_visit["km"].alias("final_km"),
        farthest_visit[FACILITY_CODE].alias("farthest_code"),
        farthest_visit["km"].alias("farthest_km"),
    )
    return stays_df.filter(F.col("transfers") > 0)
