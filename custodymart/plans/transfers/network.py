"""Graph analytics with facilities as nodes and transfers as edges."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodymart.columns import FACILITY_CODE
from custodymart.functions.measures import total
from custodymart.operators.graph import connected_components
from custodymart.operators.joins import lookup_join, with_group_totals
from custodymart.operators.paths import compute_path_weights
from custodymart.operators.relational import first_per_key, drop_missing, union_by_name
from custodymart.plans.transfers.moves import visits
from custodymart.session import checkpointed


@dataclass(frozen=True)
class TransferNetwork:
    """Directed, weighted graph of transfers between facilities.

    ``facilities`` holds the nodes (node, visits, transfers_in, transfers_out) and ``links`` holds the edges
    (sender, receiver, transfers).
    """

    facilities: DataFrame
    links: DataFrame

    @classmethod
    def of(cls, stints: DataFrame) -> TransferNetwork:
        # The first visit of each stay has a null sender.
        arrivals = visits(stints).groupBy("came_from", FACILITY_CODE).count()
        arrivals = checkpointed(arrivals.toDF("sender", "receiver", "transfers"))
        links = drop_missing(arrivals, "sender")
        metric_dfs = {
            "visits": arrivals.select("receiver", "transfers"),
            "transfers_in": links.select("receiver", "transfers"),
            "transfers_out": links.select("sender", "transfers"),
        }
        counts = union_by_name(df.toDF("node", name) for name, df in metric_dfs.items())
        return cls(
            checkpointed(
                counts.groupBy("node").agg(
                    *(total(name).alias(name) for name in metric_dfs)
                )
            ),
            links,
        )

    def hub_scores(self, damping: float = 0.85) -> DataFrame:
        """Compute PageRank for each facility, weighted by transfer count.

        Teleportation and dangling nodes contribute equally to all facilities. Omitting both only rescales
        the scores, so normalizing the damped path weights by their sum gives the exact PageRank.
        """
        outflow_share = F.col("transfers") / F.col("transfers_out")
        edges = self._links_with_sender().select(
            "receiver", "sender", damping * outflow_share
        )
        path_weights = compute_path_weights(
            self.facilities, edges.toDF("node", "neighbour", "weight")
        )
        score = F.col("value") / path_weights.agg(F.sum("value")).scalar()
        return path_weights.select(
            F.col("node").alias(FACILITY_CODE),
            "transfers_in",
            "transfers_out",
            score.alias("hub_score"),
        )

    def expected_transfers(self) -> DataFrame:
        """Compute the expected number of onward transfers per facility, modeling transfers as a Markov chain."""
        edges = self._links_with_sender().select(
            "sender", "receiver", F.col("transfers") / F.col("visits")
        )
        expected_visits = compute_path_weights(
            self.facilities, edges.toDF("node", "neighbour", "weight")
        )
        return expected_visits.select(
            F.col("node").alias(FACILITY_CODE),
            "visits",
            (F.col("visits") - F.col("transfers_out")).alias("last_visits"),
            (F.col("value") - 1).alias("expected_transfers"),
        )

    def regions(self) -> DataFrame:
        """Find the connected components formed by linking each facility to its most frequent destination."""
        top_edges = first_per_key(
            self.links, ["sender"], [-F.col("transfers"), "receiver"]
        ).select("sender", "receiver")
        facilities = self.facilities.select("node").join(
            top_edges.toDF("node", "main_destination"), "node", "left"
        )
        components = connected_components(facilities, top_edges.toDF("a", "b"))
        components_with_size = with_group_totals(
            components, ["component"], F.count("*").alias("network_size")
        )
        return components_with_size.withColumnsRenamed(
            {"node": FACILITY_CODE, "component": "network_id"}
        )

    def _links_with_sender(self) -> DataFrame:
        return lookup_join(
            self.links, self.facilities.withColumnRenamed("node", "sender"), ["sender"]
        )
