"""Tests that each model is accurate on held-out data and free of target leakage."""

from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from custodymart.plans.models import jobs
from custodymart.plans.models.at_book_in import (
    BREACH_RISK_MODEL,
    build_book_in_features,
)
from custodymart.sources.store import open_folder
from tests.support.compare import assert_same_rows, run_sql, read_source_rows
from tests.support.spark import stint, table, write_tables

MERGED_STINTS_SQL = """
    SELECT detention_facility_code AS code, stint_id, min(book_in_date_time) AS book_in,
           max(book_out_date_time) AS book_out, if(book_out >= book_in, epoch(book_out - book_in), NULL) AS seconds
    FROM detention_stints
    WHERE NOT likely_duplicate AND stint_id IS NOT NULL AND code IS NOT NULL
    GROUP BY code, stint_id
"""


def select_stints(data_dir: str, columns: str, condition: str) -> list[tuple]:
    return run_sql(
        data_dir, f"SELECT {columns} FROM ({MERGED_STINTS_SQL}) WHERE {condition}"
    )[1]


def area_under_roc(scores: pd.DataFrame, label_col: str, score_col: str) -> float:
    labelled = scores.dropna(subset=label_col)
    positive = labelled[label_col].astype(bool)
    return (labelled[score_col].rank()[positive].mean() - (positive.sum() + 1) / 2) / (
        ~positive
    ).sum()


def test_breach_risk(spark, sample_dir, tmp_path):
    result = jobs.breach_risk_model(spark, sample_dir, str(tmp_path))
    holdout_filter = "code ILIKE '%HOLD' AND book_in >= '2025-09-01'"
    holdout = select_stints(
        sample_dir, "code, stint_id, seconds >= 43200", holdout_filter
    )
    assert_same_rows(result.drop("risk"), holdout)
    scores = result.toPandas()
    assert scores["risk"].between(0, 1).all()
    auc = area_under_roc(scores, "long_hold", "risk")
    assert auc > 0.7

    published = open_folder(spark, str(tmp_path), "breach_risk_model").current()
    assert published.read("quality").first().area_under_roc == pytest.approx(
        auc, abs=0.005
    )
    unseen_room_df = table(
        spark, "detention_stints", stint("s", "2026-02-01", None, code="NEWHOLD")
    )
    assert (
        0
        < BREACH_RISK_MODEL.predict(build_book_in_features(unseen_room_df), published)
        .first()
        .prediction
        < 1
    )


def test_stint_length(spark, sample_dir):
    result = jobs.stint_length_model(spark, sample_dir)
    non_hold = "code NOT ILIKE '%HOLD'"
    holdout = select_stints(
        sample_dir,
        "code, stint_id, seconds / 86400",
        f"{non_hold} AND book_in >= '2025-07-01'",
    )
    assert_same_rows(result.drop("predicted_days"), holdout)
    [(median,)] = select_stints(
        sample_dir, "median(seconds) / 86400", f"{non_hold} AND book_out < '2025-07-01'"
    )
    actual, predicted = (
        np.log1p(values)
        for _, values in result.toPandas()[["actual_days", "predicted_days"]].items()
    )
    assert np.isfinite(predicted).all() and (predicted >= 0).all()
    assert (actual - predicted).abs().mean() < 0.75 * (
        actual - np.log1p(median)
    ).abs().mean()


@pytest.mark.parametrize("job", [jobs.breach_risk_model, jobs.stint_length_model])
def test_predictions_do_not_depend_on_holdout_outcomes(spark, tmp_path, job):
    def predict(holdout_hours):
        rows = [
            stint(
                f"{month}-{i}", f"2025-{month}-02 {i:02}:00", hours or 2 * i, code=code
            )
            for month, hours in (("03", None), ("10", holdout_hours))
            for code in ("AHOLD", "JAIL")
            for i in range(20)
        ]
        result = job(
            spark, write_tables(tmp_path / str(holdout_hours), detention_stints=rows)
        )
        return result.drop("long_hold", "actual_days")

    assert_same_rows(predict(1), predict(500))


def test_duplicate_scores_are_accurate_without_holdout_labels(
    spark, sample_dir, tmp_path
):
    rows = read_source_rows(sample_dir, "detention_stints")
    cutoff = datetime(2025, 9, 1)
    result = jobs.duplicate_flag_model(spark, sample_dir)
    holdout = result.drop("duplicate_score")
    assert_same_rows(
        holdout,
        [
            [row[col] for col in holdout.columns]
            for row in rows
            if row["published_at"] >= cutoff
        ],
    )
    scores = result.toPandas()
    assert scores["duplicate_score"].between(0, 1).all()
    assert area_under_roc(scores, "likely_duplicate", "duplicate_score") > 0.9

    masked_rows = [
        row | {"likely_duplicate": None} if row["published_at"] >= cutoff else row
        for row in rows
    ]
    masked_result = jobs.duplicate_flag_model(
        spark, write_tables(tmp_path, detention_stints=masked_rows)
    )
    assert_same_rows(
        masked_result.drop("likely_duplicate"), result.drop("likely_duplicate")
    )


@pytest.mark.parametrize(
    "job", [jobs.breach_risk_model, jobs.stint_length_model, jobs.duplicate_flag_model]
)
def test_models_score_with_empty_training_set(spark, tmp_path, job):
    rows = [
        stint("s", "2025-12-01", None, code=code, published_at=datetime(2026, 1, 1))
        for code in ("AHOLD", "JAIL")
    ]
    scores = [
        row[-1]
        for row in job(spark, write_tables(tmp_path, detention_stints=rows)).collect()
    ]
    assert scores and all(0 <= score <= 1 for score in scores)


def test_facility_clusters_have_low_within_cluster_variance(spark, sample_dir):
    result = jobs.facility_clusters(spark, sample_dir)
    features_sql = """
        SELECT detention_facility_code, ln(count(*)),
               ln(1 + avg(epoch(book_out_date_time - book_in_date_time)) / 86400),
               count(*) FILTER (book_in_criminality LIKE '1%') / count(*),
               count(*) FILTER (final_order_yes_no = 'YES') / count(*)
        FROM detention_stints
        WHERE NOT likely_duplicate AND detention_facility_code IS NOT NULL AND book_out_date_time >= book_in_date_time
        GROUP BY ALL
        HAVING count(*) >= 10
    """
    assert_same_rows(result.drop("cluster_no"), run_sql(sample_dir, features_sql)[1])

    features = result.drop("detention_facility_code").toPandas()
    labels = features.pop("cluster_no").to_numpy()
    scaled = (features - features.mean()) / features.std(ddof=0)
    assert set(labels) == set(range(5))
    squared_distances = (
        (scaled.to_numpy()[:, None] - scaled.groupby(labels).mean().to_numpy()) ** 2
    ).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() > 0.97
    assert squared_distances[range(len(labels)), labels].sum() < 0.55 * scaled.size


def test_fewer_facilities_than_clusters(spark, tmp_path):
    rows = [
        stint("s", "2025-01-01", hours, code=code)
        for code, hours in (("A", 1), ("B", 1), ("C", 90))
    ] * 10
    result = jobs.facility_clusters(
        spark, write_tables(tmp_path, detention_stints=rows)
    )
    clusters = dict(result.select("detention_facility_code", "cluster_no").collect())
    assert clusters["A"] == clusters["B"] != clusters["C"]


def test_forecast_beats_naive_baselines_without_lookahead(spark, sample_dir, tmp_path):
    start = date(2025, 12, 18)
    rows = read_source_rows(sample_dir, "facility_population")
    reports = (
        pd.DataFrame(rows)
        .query("n_detained >= 0")
        .groupby(["population_date", "detention_facility_code"])
        .max()
    )
    reports = reports["n_detained"].unstack()
    history = reports[reports.index < start]
    active = history.columns[
        history[history.index >= start - timedelta(28)].count() >= 14
    ]
    actual = reports.reindex([start + timedelta(day) for day in range(14)])[active]

    result = jobs.population_forecast(spark, sample_dir)
    forecast = result.toPandas().pivot(
        index="forecast_date", columns="detention_facility_code"
    )
    np.testing.assert_array_equal(forecast["actual"], actual)
    assert (forecast["predicted"] >= 0).all(axis=None)
    mae, *baseline_maes = (
        (actual - predicted).abs().mean(axis=None)
        for predicted in (
            forecast["predicted"],
            history[active].mean(),
            history[active].ffill().iloc[-1],
        )
    )
    assert mae < min(baseline_maes)

    history_rows = [
        row for row in rows if row["population_date"] and row["population_date"] < start
    ]
    history_only_result = jobs.population_forecast(
        spark, write_tables(tmp_path, facility_population=history_rows)
    )
    assert_same_rows(history_only_result.drop("actual"), result.drop("actual"))
