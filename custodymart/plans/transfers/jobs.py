"""Entry points for transfer reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from custodymart.plans.stints import read_stints
from custodymart.plans.transfers import distances, moves
from custodymart.plans.transfers.network import TransferNetwork
from custodymart.sources.tables import read_tables


def transfer_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transfers between each pair of facilities."""
    return moves.compute_transfer_flows(read_stints(spark, data_dir))


def transfer_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how far the person was moved from their first facility during each stay."""
    return distances.compute_stay_distances(
        *read_tables(spark, data_dir, "detention_stints", "facility_locations")
    )


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three-facility routes that account for at least 0.1% of all three-visit sequences."""
    return moves.find_frequent_routes(read_stints(spark, data_dir))


def transfer_hub_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each facility's PageRank centrality in the transfer network."""
    return TransferNetwork.of(read_stints(spark, data_dir)).hub_scores()


def transfer_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group facilities into regional networks by their most frequent transfer destination."""
    return TransferNetwork.of(read_stints(spark, data_dir)).regions()


def expected_onward_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the expected number of onward transfers for a person booked into each facility."""
    return TransferNetwork.of(read_stints(spark, data_dir)).expected_transfers()
