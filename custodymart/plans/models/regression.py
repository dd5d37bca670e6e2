"""Train, save, apply and evaluate a generalized linear model with low-cardinality features.

Training rows with identical features are first aggregated into one weighted row. This leaves the
coefficients unchanged, and the solver iterates over a few thousand rows regardless of table size.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custodymart.operators.relational import drop_missing
from custodymart.session import checkpointed
from custodymart.sources.store import Version

log = logging.getLogger(__name__)

MODEL_DIR = "model"
SCORES_TABLE = "scores"
METRICS_TABLE = "quality"


@dataclass(frozen=True)
class Regression:
    """A ``binomial`` or ``gaussian`` GLM that predicts the ``label`` column.

    ``numbers`` lists non-null numeric columns, rounded to coarse bins. ``categories`` maps integer columns
    to the values to one-hot encode; any other value, including null, is the reference level.
    """

    family: str
    numbers: Sequence[str] = ()
    categories: Mapping[str, Sequence[int]] = field(default_factory=dict)

    def fit(self, training_df: DataFrame, version: Version) -> None:
        """Fit the model and save it to ``version``."""
        weighted_df = training_df.groupBy(*self.numbers, *self.categories).agg(
            F.avg("label").alias("label"), F.count("*").cast("double").alias("weight")
        )
        weighted_df = weighted_df.select(
            self._features().alias("features"), "label", "weight"
        ).unionByName(self._prior(training_df))
        model = GeneralizedLinearRegression(
            family=self.family, weightCol="weight", tol=1e-3
        ).fit(
            checkpointed(
                weighted_df.withColumn("features", array_to_vector(F.col("features")))
            )
        )
        with version.new_table(MODEL_DIR) as model_path:
            model.save(model_path)

    def predict(self, df: DataFrame, version: Version) -> DataFrame:
        """Add a ``prediction`` column with the expected label, using the model saved in ``version``."""
        model = GeneralizedLinearRegressionModel.load(version.folder_of(MODEL_DIR))
        return model.transform(
            df.withColumn("features", array_to_vector(self._features()))
        ).drop("features")

    def _terms(self) -> list[str]:
        indicators = (
            f"{name} <=> {value}"
            for name, values in self.categories.items()
            for value in values
        )
        return [*self.numbers, *indicators]

    def _features(self) -> Column:
        return F.array(*(F.expr(f"double({term})") for term in self._terms()))

    def _prior(self, training_df: DataFrame) -> DataFrame:
        """Build one low-weight, neutral pseudo-observation per coefficient so unseen values still get an estimate."""
        num_features = len(self._terms())
        feature_indices = F.sequence(F.lit(1), F.lit(num_features))
        one_hot = F.transform(
            feature_indices, lambda index: (index == F.col("id")).cast("double")
        )
        return training_df.sparkSession.range(
            0, num_features + 1, numPartitions=1
        ).select(
            one_hot.alias("features"),
            F.lit(0.5).alias("label"),
            F.lit(0.1).alias("weight"),
        )


def report_auc(
    version: Version, scores_df: DataFrame, label_col: str, score_col: str
) -> None:
    """Write and log the ROC AUC of held-out scores. The AUC is null unless both classes are present."""
    labelled_df = drop_missing(scores_df, label_col).select(
        F.col(label_col).cast("double").alias("label"), score_col
    )
    row_count, has_both_classes = labelled_df.agg(
        F.count("*"), F.min("label") < F.max("label")
    ).first()
    auc = (
        BinaryClassificationEvaluator(rawPredictionCol=score_col).evaluate(labelled_df)
        if has_both_classes
        else None
    )
    metric_cols = F.lit(row_count).cast("long").alias("held_out_rows"), F.lit(auc).cast(
        "double"
    ).alias("area_under_roc")
    report_metrics(
        version, version.spark.range(0, 1, numPartitions=1).select(*metric_cols)
    )


def report_metrics(version: Version, metrics_df: DataFrame) -> None:
    """Write one row of evaluation metrics alongside the model and log it."""
    log.info(
        "Held-out quality of %s: %s",
        version.path,
        version.write(METRICS_TABLE, metrics_df).first().asDict(),
    )
