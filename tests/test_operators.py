"""Tests that check the generic operators against brute-force results on edge-case inputs."""

import math
import random
import struct
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from custodymart.operators import ordered, paths, relational
from custodymart.operators.asof import next_event_join
from custodymart.operators.fuzzy import levenshtein_join
from custodymart.operators.graph import connected_components
from custodymart.operators.joins import lookup_join, anti_join
from custodymart.operators.nearest import nearest_join
from custodymart.operators.paths import compute_path_weights
from custodymart.operators.polygons import point_in_polygon_join
from custodymart.operators.quantiles import exact_percentiles
from custodymart.session import settings
from tests.support.compare import assert_same_rows


def test_null_keys_match_only_in_null_safe_joins(spark):
    df = spark.createDataFrame([("a",), ("b",), (None,)], "key string")
    lookup_df = spark.createDataFrame([("a", 1), (None, 2)], "key string, value int")
    assert_same_rows(
        lookup_join(df, lookup_df, ["key"]), [("a", 1), ("b", None), (None, None)]
    )
    assert_same_rows(
        lookup_join(df, lookup_df, ["key"], null_matches=True),
        [("a", 1), ("b", None), (None, 2)],
    )
    assert_same_rows(anti_join(df, lookup_df, ["key"]), [("b",)])


def test_column_and_row_selection(spark):
    df = spark.createDataFrame(
        [(1.0, 1, 2), (math.nan, 1, 2), (None, 1, 2)],
        "x double, `a.b` int, Geometry_x int",
    )
    assert_same_rows(relational.drop_missing(df, "x"), [(1.0, 1, 2)])
    assert relational.drop_columns(df, containing="geometry_").columns == ["x", "a.b"]
    assert relational.with_first_column(df, "geometry_x", F.lit(0)).columns == [
        "geometry_x",
        "x",
        "a.b",
    ]


def test_scan_aggregates_match_brute_force_for_hot_and_cold_keys(strained):
    rng = random.Random(1)
    keys = ["hot"] * 150 + [None] * 60 + [f"cold{n % 20}" for n in range(60)]
    rows = [
        (key, position, rng.choice([None] * 30 + list(range(5))))
        for position, key in enumerate(keys)
    ]
    df = strained.createDataFrame(
        rows + rows[:9], "key string, position int, value int"
    )
    assert {key for (key,) in ordered.find_hot_keys(df, ["key"]).collect()} == {
        "hot",
        None,
    }

    aggs = {
        ordered.SUM: sum,
        ordered.MIN: min,
        ordered.MAX: max,
        ordered.NEAREST_NON_NULL: lambda values: values[-1],
    }
    specs = [
        direction(agg, "value")
        for direction in (ordered.earlier, ordered.later)
        for agg in aggs
    ]
    result = ordered.scan_groups(
        df, ["key"], ["position"], {f"look{n}": spec for n, spec in enumerate(specs)}
    )

    def expected_row(key, position, value):
        group = [
            (pos, val)
            for row_key, pos, val in rows
            if row_key == key and val is not None
        ]
        frames = [val for pos, val in group if pos < position], [
            val for pos, val in group[::-1] if pos > position
        ]
        return (
            key,
            position,
            value,
            *(
                agg(frame) if frame else None
                for frame in frames
                for agg in aggs.values()
            ),
        )

    assert_same_rows(result, [expected_row(*row) for row in rows])


def test_exact_percentiles_match_numpy(strained):
    rng = random.Random(2)
    uniform_values = [rng.random() for _ in range(301)]
    groups = {
        "wide": uniform_values,
        "ties": [1.0] * 90 + [2.0] * 10,
        None: [5.0],
        "two": [1.0, 4.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    quantiles = {"low": 0.0, "median": 0.5, "p90": 0.9, "high": 1.0}
    result = exact_percentiles(
        strained.createDataFrame(rows, "key string, value double"),
        ["key"],
        "value",
        quantiles,
    )
    expected = [
        (key, *np.quantile(values, list(quantiles.values())).tolist())
        for key, values in groups.items()
    ]
    assert_same_rows(result, expected)


def test_next_event_join_includes_equal_timestamps_and_breaks_ties_with_nulls_last(
    spark,
):
    day1, day2, day3 = (datetime(2025, 1, day) for day in (1, 2, 3))
    rows = [
        (1, "a", day1),
        (2, "a", day2),
        (3, "a", day3),
        (4, None, day1),
        (5, "a", None),
        (6, "b", day1),
    ]
    events = [
        ("a", day2, None),
        ("a", day2, "y"),
        ("a", day2, "x"),
        (None, day2, "z"),
        ("b", None, "z"),
    ]
    joined_df = next_event_join(
        spark.createDataFrame(rows, "id int, key string, asked timestamp_ntz"),
        spark.createDataFrame(events, "key string, at timestamp_ntz, label string"),
        "key",
        "asked",
        ["at", "label"],
        "next",
    )
    assert dict(joined_df.select("id", "next.label").collect()) == {
        1: "x",
        2: "x",
    } | dict.fromkeys([3, 4, 5, 6])


def test_connected_components_of_long_chain_star_and_isolated_node(spark):
    chain = random.Random(3).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((450, leaf) for leaf in range(400, 500)),
        (7, None),
        (900, 900),
    ]
    expected = (
        dict.fromkeys(chain, 0) | dict.fromkeys(range(400, 500), 400) | {900: 900}
    )
    nodes_df = spark.createDataFrame([(node,) for node in expected], "node int")
    assert (
        dict(
            connected_components(
                nodes_df, spark.createDataFrame(edges, "a int, b int")
            ).collect()
        )
        == expected
    )


def exact_path_weights(num_nodes: int, edges: list[tuple]) -> list[float]:
    matrix = np.eye(num_nodes)
    for node, neighbour, weight in edges:
        matrix[node, neighbour] -= weight
    return np.linalg.solve(matrix, np.ones(num_nodes)).tolist()


def build_graph(spark, num_nodes, edges):
    return spark.range(num_nodes).toDF("node"), spark.createDataFrame(
        edges, "node long, neighbour long, weight double"
    )


@pytest.mark.parametrize(
    "edges",
    [
        pytest.param([(n, n + 1, 1.0) for n in range(30)], id="long chain"),
        pytest.param([(0, 1, 1.0), (1, 0, 1 - 1e-5)], id="back and forth"),
        pytest.param(
            [(n, (n + 1) % 12, 1.0 if n else 0.999) for n in range(12)],
            id="ring that barely leaks",
        ),
        pytest.param(
            [(n, 0, 0.85) for n in range(1, 200)]
            + [(0, n, 0.004) for n in range(1, 200)],
            id="hub",
        ),
        pytest.param([], id="no edges"),
    ],
)
def test_path_weights_match_exact_solution_even_with_slow_decay(strained, edges):
    assert_same_rows(
        compute_path_weights(*build_graph(strained, 200, edges)),
        enumerate(exact_path_weights(200, edges)),
    )


def test_path_weights_converge_across_solver_restarts(spark, monkeypatch):
    monkeypatch.setattr(paths, "CYCLE_STEPS", 2)
    edges = [(n, (n + 1) % 7, 1.0 if n else 0.9) for n in range(7)]
    assert_same_rows(
        compute_path_weights(*build_graph(spark, 7, edges)),
        enumerate(exact_path_weights(7, edges)),
    )


def test_small_graph_uses_fewer_shuffle_partitions_than_session_setting(spark):
    sc = spark.sparkContext
    edges = [(0, 1, 0.5), (1, 0, 0.25)]
    conf = {
        "spark.sql.shuffle.partitions": str(10 * sc.defaultParallelism),
        "spark.sql.adaptive.enabled": "true",
    }
    with settings(spark, conf):
        sc.setLocalProperty("spark.jobGroup.id", "small graph")
        try:
            assert_same_rows(
                compute_path_weights(*build_graph(spark, 2, edges)),
                enumerate(exact_path_weights(2, edges)),
            )
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        assert {key: spark.conf.get(key) for key in conf} == conf
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("small graph"))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert (
        max(stage.numCompletedTasks for stage in stages if stage)
        <= 2 * sc.defaultParallelism
    )


def test_divergent_path_weights_raise(spark):
    with pytest.raises(ArithmeticError):
        compute_path_weights(
            *build_graph(spark, 4, [(n, (n + 1) % 4, 1.0) for n in range(4)])
        )


def haversine_km(lat1, lon1, lat2, lon2):
    sin_lat = math.sin(math.radians(lat2 - lat1) / 2)
    sin_lon = math.sin(math.radians(lon2 - lon1) / 2)
    cos_product = math.cos(math.radians(lat1)) * math.cos(math.radians(lat2))
    return (
        2 * 6371 * math.asin(math.sqrt(min(sin_lat**2 + cos_product * sin_lon**2, 1)))
    )


@pytest.mark.parametrize("target_count", [0, 1, 17, 700])
def test_nearest_join_matches_brute_force(strained, target_count):
    rng = random.Random(target_count)

    def random_point():
        dense_city = 40 + rng.random() / 1e4, -100 + rng.random() / 1e4
        date_line = rng.uniform(-5, 5), rng.choice([-1, 1]) * rng.uniform(179, 180)
        pole = rng.uniform(89, 90), rng.uniform(-180, 180)
        return rng.choice(
            [
                dense_city,
                date_line,
                pole,
                (0.0, 0.0),
                (rng.uniform(-90, 90), rng.uniform(-180, 180)),
            ]
        )

    points, targets = (
        [(n, *random_point()) for n in range(count)] for count in (200, target_count)
    )
    dfs = (
        strained.createDataFrame(rows, "id int, lat double, lon double")
        for rows in (points, targets)
    )
    expected = [
        (
            n,
            *min(
                ((haversine_km(*src, *dst), target_id) for target_id, *dst in targets),
                default=(None, None),
            )[::-1],
        )
        for n, *src in points
    ]
    assert_same_rows(nearest_join(*dfs), expected)


def polygon(*rings, order="<"):
    body = b"".join(
        struct.pack(f"{order}I{2 * len(ring)}d", len(ring), *sum(ring, ()))
        for ring in rings
    )
    return struct.pack(f"{order}BII", order == "<", 3, len(rings)) + body


def test_point_in_polygon_includes_boundaries_and_excludes_holes(spark):
    def square(low, high):
        return [(low, low), (high, low), (high, high), (low, high), (low, low)]

    shapes = [
        ("holed", polygon(square(0, 10), square(4, 6))),
        ("holed", polygon(square(0, 10), square(4, 6))),
        (
            "pair",
            struct.pack("<BII", 1, 6, 2)
            + polygon(square(10, 12))
            + polygon(square(95, 99), order=">"),
        ),
        ("diamond", polygon([(20, 0), (22, 2), (20, 4), (18, 2), (20, 0)])),
        # WKB geometry deliberately truncated for this test.
        ("cut off", polygon(square(0, 50))[:-3]),
        ("absent", None),
    ]
    expected = {
        (1, 1): ["holed"],
        (1, 4): ["holed"],
        (5, 0): ["holed"],
        (4, 5): ["holed"],
        (5, 5): [],
        (-1, 0): [],
        (10, 10): ["holed", "pair"],
        (96, 96): ["pair"],
        (20, 2): ["diamond"],
        (21, 1): ["diamond"],
        (19, 4): [],
        (1e300, -1e300): [],
    }
    points_df = spark.createDataFrame(
        [(float(x), float(y)) for x, y in expected], "x double, y double"
    )
    joined_df = point_in_polygon_join(
        points_df, spark.createDataFrame(shapes, "name string, geometry binary")
    )
    assert_same_rows(
        joined_df,
        [
            (float(x), float(y), name)
            for (x, y), names in expected.items()
            for name in names
        ],
    )


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
    return row[-1]


@pytest.mark.parametrize("direct", [2, 1_000])
def test_levenshtein_join_keeps_all_matches_when_splitting_large_blocks(spark, direct):
    rng = random.Random(5)

    def random_rows():
        def random_text():
            return "".join(rng.choices("abé🙂", k=rng.randrange(6))) + rng.choice(
                ["", " st", " st", "st", " sd"]
            )

        return sorted({(rng.choice("xxxy"), random_text()) for _ in range(150)})

    left, right = random_rows(), random_rows()
    dfs = (
        spark.createDataFrame(rows, "block string, text string")
        for rows in (left, right)
    )
    pairs = [
        (block, a, b, edit_distance(a, b))
        for block, a in left
        for right_block, b in right
        if block == right_block
    ]
    assert_same_rows(
        levenshtein_join(*dfs, max_distance=2, direct=direct),
        [pair for pair in pairs if pair[3] <= 2],
    )
