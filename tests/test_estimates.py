"""Compare approximate aggregates and iterative algorithms with exact results."""

import math
from collections import defaultdict
from itertools import groupby, pairwise

import numpy as np
import pytest

from custodymart.plans.custody import people
from custodymart.plans.custody.jobs import approx_people_counts
from custodymart.plans.hold_rooms import durations
from custodymart.plans.stints import read_stints
from custodymart.plans.transfers.jobs import (
    expected_onward_transfers,
    transfer_hub_rank,
)
from tests.support.compare import assert_same_rows, read_source_rows


@pytest.fixture(params=["sample_dir", "rough_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_people_counts_are_within_tolerance_for_every_group(spark, data_dir):
    exact = defaultdict(set)
    for row in read_source_rows(data_dir, "detention_stints"):
        if row["unique_identifier"] is not None and row["book_in_date_time"]:
            state = row["state"]
            month = row["book_in_date_time"].date().replace(day=1)
            year = month.replace(month=1)
            for group in (
                ("state_month", state, month),
                ("state_year", state, year),
                ("national_year", None, year),
            ):
                exact[group].add(row["unique_identifier"])
    estimates = {
        row[:3]: row.approx_people
        for row in approx_people_counts(spark, data_dir).collect()
    }
    assert estimates == pytest.approx(
        {group: len(ids) for group, ids in exact.items()}, rel=0.05, abs=2
    )


def test_people_sketch_size_is_bounded_for_a_million_ids(spark):
    stints = spark.range(1_000_000).selectExpr(
        "string(id) AS unique_identifier",
        "'QA' AS state",
        "timestamp_ntz'2025-01-01' AS book_in_date_time",
    )
    sketches = people.build_monthly_people_sketches(stints)
    assert len(sketches.first().sketch) < 17_000
    assert people.estimate_distinct_people(
        sketches, "year"
    ).first().approx_people == pytest.approx(1e6, rel=0.03)


def test_hold_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    large_group = spark.range(30_000).selectExpr(
        "false AS likely_duplicate",
        "'XHOLD' AS detention_facility_code",
        "timestamp_ntz'2020-01-01' AS book_in_date_time",
        "book_in_date_time + id * INTERVAL 1 MINUTE AS book_out_date_time",
    )
    stints = read_stints(spark, data_dir).unionByName(
        large_group, allowMissingColumns=True
    )
    exact = defaultdict(list)
    for row in stints.toArrow().to_pylist():
        start = row["book_in_date_time"]
        end = row["book_out_date_time"]
        code = row["detention_facility_code"] or ""
        if (
            row["likely_duplicate"] is False
            and code.upper().endswith("HOLD")
            and start
            and end
            and end >= start
        ):
            exact[row["state"], start.date().replace(day=1)].append(
                (end - start).total_seconds() / 3600
            )

    result = durations.estimate_hold_quantiles(stints).collect()
    assert {row[:2]: row.row_count for row in result} == {
        group: len(hours) for group, hours in exact.items()
    }
    for state, month, count, *estimates in result:
        hours = sorted(exact[state, month])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            low = max(math.floor((quantile - 0.005) * count), 1)
            high = math.ceil((quantile + 0.005) * count)
            assert hours[low - 1] <= estimate <= hours[high - 1]


@pytest.fixture
def network(data_dir):
    """Return the facility codes, visit counts per facility and transfer count matrix."""
    stays = defaultdict(set)
    for row in read_source_rows(data_dir, "detention_stints"):
        booking = row["book_in_date_time"], row["detention_facility_code"]
        if row["likely_duplicate"] is False and None not in (row["stay_id"], *booking):
            stays[row["stay_id"]].add(booking)
    codes = sorted({code for bookings in stays.values() for _, code in bookings})
    visits = np.zeros(len(codes), int)
    transfers = np.zeros((len(codes), len(codes)), int)
    for bookings in stays.values():
        route = [
            codes.index(code)
            for code, _ in groupby(code for _, code in sorted(bookings))
        ]
        np.add.at(visits, route, 1)
        for src, dst in pairwise(route):
            transfers[src, dst] += 1
    return codes, visits, transfers


def test_hub_scores_match_exact_pagerank(spark, data_dir, network):
    codes, _, transfers = network
    num_nodes = len(codes)
    out_degree = transfers.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_degree > 0, transfers / np.maximum(out_degree, 1), 1 / num_nodes
    )
    scores = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transition_matrix.T,
        np.full(num_nodes, 0.15 / num_nodes),
    )
    expected = zip(
        codes,
        transfers.sum(axis=0).tolist(),
        out_degree.ravel().tolist(),
        scores.tolist(),
    )
    assert_same_rows(transfer_hub_rank(spark, data_dir), expected)


def test_expected_onward_transfers_match_exact_solution(spark, data_dir, network):
    codes, visits, transfers = network
    transition_matrix = transfers / visits[:, None]
    onward_transfers = np.linalg.solve(
        np.eye(len(codes)) - transition_matrix, transition_matrix.sum(axis=1)
    )
    expected = zip(
        codes,
        visits.tolist(),
        (visits - transfers.sum(axis=1)).tolist(),
        onward_transfers.tolist(),
    )
    assert_same_rows(expected_onward_transfers(spark, data_dir), expected)
