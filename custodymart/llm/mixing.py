"""Mix a corpus to target weights using soft domain assignments, where a document may belong to several domains.

A document with ``tokens`` t, ``posteriors`` p and sampling rate r is expected to add r * t * p[d] tokens to
domain d, and r * t to its source. The rates minimise the squared errors between these totals and their targets,
each divided by the tokens available, subject to 0 <= r <= max_rate. They are fitted by accelerated projected
gradient descent (Beck and Teboulle, 2009).

Each step is one aggregation over all documents. Per-source totals and gradients stay in a DataFrame, so the number
of sources is unbounded; only per-domain totals are collected to the driver. A document's rate is recomputed from
its memberships, its source's row and the step history, so rates are never stored.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custodymart.llm.corpus import literal_table, pack_row, unpack_with_results
from custodymart.operators.joins import lookup_join
from custodymart.session import checkpointed

log = logging.getLogger(__name__)

# Gradient descent stops once each domain's absolute error, and the absolute error summed over all sources, are
# at most this fraction of the budget, or once the totals stop changing.
TOLERANCE = 1e-3
MAX_STEPS = 100


class Mixture(NamedTuple):
    """A fitted mixture. ``targets`` and ``expected`` hold per-domain token counts.

    The ``sources`` DataFrame has the ``target`` and ``expected`` tokens of each ``source``, and its ``pulls``: its
    gradient term at each of the ``steps``. The null source represents all sources without an explicit weight.
    """

    domains: tuple[str, ...]
    sources: DataFrame
    first_rate: float
    max_rate: float
    targets: np.ndarray
    expected: np.ndarray
    steps: tuple[dict, ...] = ()


def compute_tempered_source_weights(
    memberships: DataFrame, exponent: float
) -> DataFrame:
    """Return each ``source`` with ``weight = tokens ** exponent``. An exponent below 1 downweights large sources."""
    return memberships.groupBy("source").agg(
        F.pow(F.sum("tokens"), exponent).alias("weight")
    )


def fit_mixture(
    memberships: DataFrame,
    domains: Sequence[str],
    domain_weights: Mapping[str, float],
    source_weights: DataFrame | Mapping[str | None, float] | None = None,
    budget: float = 1.0,
    max_rate: float = 4.0,
) -> Mixture:
    """Fit sampling rates for rows with ``source``, ``tokens`` and ``posteriors`` over ``domains``.

    The target size is ``budget`` times the corpus's token count, allocated by ``domain_weights`` and also by
    ``source_weights``: a mapping, or a DataFrame of ``source`` and ``weight``, in which null covers both null and
    unlisted sources. Weights are relative and default to zero, and duplicate source entries are summed. The share
    of a domain or source with no tokens is redistributed to the others. If the targets are infeasible, the
    closest fit within the bounds is returned and a warning is logged.
    """
    if not isinstance(source_weights, DataFrame):
        weight_rows = (source_weights or {None: 1.0}).items()
        source_weights = literal_table(
            memberships.sparkSession, weight_rows, "source string, weight double"
        )
    weights = checkpointed(
        source_weights.groupBy(_source()).agg(
            F.sum("weight").cast("double").alias("weight")
        )
    )
    if (
        min(budget, max_rate, *domain_weights.values()) < 0
        or not weights.filter("weight < 0").isEmpty()
    ):
        raise ValueError("Weights, budget and max_rate must not be negative")

    memberships = memberships.select(_source(), "tokens", "posteriors").filter(
        "tokens > 0"
    )
    joined = lookup_join(
        memberships,
        weights.select("source", F.col("source").alias("named")),
        ["source"],
    )
    memberships = checkpointed(
        joined.select(F.col("named").alias("source"), "tokens", "posteriors")
    )
    source_totals = checkpointed(
        _join_on_source(
            _aggregate_expected_tokens(memberships, domains, F.lit(1.0)), weights
        )
    )
    (total_tokens, total_weight), available = _collect_totals(
        source_totals, domains, F.col("taken"), F.col("weight")
    )

    target_tokens = budget * total_tokens
    initial_rate = min(budget, max_rate)
    sources = source_totals.select(
        "source",
        F.col("taken").alias("available"),
        (
            F.coalesce("weight", F.lit(0.0)) * (target_tokens / (total_weight or 1.0))
        ).alias("target"),
        (F.col("taken") * initial_rate).alias("expected"),
        F.lit(0.0).alias("last_pull"),
        F.array().cast("array<double>").alias("pulls"),
    )
    effective_weights = np.array(
        [domain_weights.get(name, 0.0) for name in domains]
    ) * (available > 0)
    targets = target_tokens * effective_weights / (effective_weights.sum() or 1.0)
    initial_mixture = Mixture(
        tuple(domains),
        sources,
        initial_rate,
        max_rate,
        targets,
        initial_rate * available,
    )
    return _run_gradient_descent(memberships, initial_mixture, available, target_tokens)


def with_sampling_rates(
    memberships: DataFrame, mixture: Mixture, seed: int = 0
) -> DataFrame:
    """Add each row's sampling ``rate``, and ``copies``: the rate after unbiased, hash-based stochastic rounding.

    Rows with no tokens, such as null and empty texts, count towards no target and get rate 0. Rows with identical
    memberships get the same rate, and duplicate rows also get the same copies. Null ids and sources are allowed.
    Other columns are preserved unless their names collide with an output column.
    """
    rows = memberships.select(pack_row(), "doc_id", "tokens", "posteriors", _source())
    default_source = mixture.sources.filter(F.isnull("source")).first()
    default_grads = F.from_json(
        F.lit(json.dumps(default_source.pulls if default_source else [])),
        "array<double>",
    )
    rows = _join_on_source(rows, mixture.sources.select("source", "pulls"))
    with_rates = rows.withColumn(
        "pulls", F.coalesce("pulls", default_grads)
    ).withColumn("rate", _sampling_rate(mixture))
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "tokens"), 11) * 2.0**-53
    )
    return unpack_with_results(
        with_rates,
        {"rate": F.col("rate"), "copies": F.floor(F.col("rate") + uniform).cast("int")},
    )


def resample(df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times."""
    return unpack_with_results(
        df.select(pack_row(), F.explode(F.array_repeat(F.lit(0), "copies"))), {}
    )


def _source() -> Column:
    return F.col("source").cast("string").alias("source")


def _join_on_source(df: DataFrame, lookup: DataFrame) -> DataFrame:
    return lookup_join(df, lookup, ["source"], null_matches=True)


def _run_gradient_descent(
    memberships: DataFrame,
    mixture: Mixture,
    available: np.ndarray,
    target_tokens: float,
) -> Mixture:
    """Iterate until convergence or ``MAX_STEPS``. ``available`` holds each domain's token count in the corpus."""
    residual = F.col("expected") - F.col("target")
    error = max(
        [
            mixture.sources.agg(F.sum(F.abs(residual))).first()[0] or 0.0,
            *abs(mixture.expected - mixture.targets),
        ]
    )
    abs_tolerance = TOLERANCE * target_tokens
    prev_grad = 0.0
    stalled_steps = 0
    while (
        error > abs_tolerance
        and stalled_steps < 2
        and (n_steps := len(mixture.steps)) < MAX_STEPS
    ):
        # After scaling by the available tokens, the domain and source terms each add at most 1 to the curvature.
        grad = (mixture.expected - mixture.targets) / (
            2 * np.where(available > 0, available, np.inf)
        )
        source_grad = residual / (2 * F.col("available"))
        # Totals are linear in the rates, so the gradient at the extrapolated rates needs no extra pass over the data.
        momentum = max(n_steps - 1, 0) / (n_steps + 2)
        step = {
            "number": n_steps,
            "momentum": momentum,
            "pull": (grad + momentum * (grad - prev_grad)).tolist(),
        }
        grad_history = F.array_append(
            "pulls", source_grad + momentum * (source_grad - F.col("last_pull"))
        )
        sources = mixture.sources.withColumns(
            {"pulls": grad_history, "last_pull": source_grad}
        )
        mixture = mixture._replace(steps=(*mixture.steps, step))
        prev_grad = grad

        source_totals = _aggregate_expected_tokens(
            _join_on_source(memberships, sources.select("source", "pulls")),
            mixture.domains,
            _sampling_rate(mixture),
        )
        sources = checkpointed(_join_on_source(source_totals, sources))
        abs_diffs = (
            F.abs(F.col("taken") - F.col(name)) for name in ("target", "expected")
        )
        (source_error, source_delta), expected = _collect_totals(
            sources, mixture.domains, *abs_diffs
        )
        error = max([source_error, *abs(expected - mixture.targets)])
        stalled_steps = (
            stalled_steps + 1
            if max([source_delta, *abs(expected - mixture.expected)])
            < abs_tolerance / 20
            else 0
        )
        sources = sources.drop("expected", "by_domain").withColumnRenamed(
            "taken", "expected"
        )
        mixture = mixture._replace(sources=sources, expected=expected)
    if error > abs_tolerance:
        log.warning(
            "The corpus cannot meet the mixture: it is off by %.0f of %.0f tokens",
            error,
            target_tokens,
        )
    return mixture


def _sampling_rate(mixture: Mixture) -> Column:
    """Compute a row's rate by replaying each recorded step: momentum extrapolation, gradient update, projection."""

    def apply_step(rates: Column, step: Column) -> Column:
        domain_grad = sum(
            F.col("posteriors")[domain] * step["pull"][domain]
            for domain in range(len(mixture.domains))
        )
        gradient = domain_grad + F.coalesce(F.get("pulls", step["number"]), F.lit(0.0))
        updated = (
            rates["now"]
            + step["momentum"] * (rates["now"] - rates["before"])
            - gradient
        )
        projected = F.least(
            F.greatest(updated, F.lit(0.0)), F.lit(float(mixture.max_rate))
        )
        return F.struct(projected.alias("now"), rates["now"].alias("before"))

    step_type = "struct<number: int, momentum: double, pull: array<double>>"
    steps = F.from_json(F.lit(json.dumps(mixture.steps)), f"array<{step_type}>")
    initial_rate = F.lit(float(mixture.first_rate))
    rate = F.aggregate(
        steps,
        F.struct(initial_rate.alias("now"), initial_rate.alias("before")),
        apply_step,
    )["now"]
    return F.when(F.col("tokens") > 0, rate).otherwise(0.0)


def _aggregate_expected_tokens(
    memberships: DataFrame, domains: Sequence[str], rate: Column
) -> DataFrame:
    """Sum the expected tokens per ``source`` at ``rate``, in total (``taken``) and per domain (``by_domain``)."""
    by_domain = F.array(
        *(F.sum(F.col("taken") * F.col("posteriors")[i]) for i in range(len(domains)))
    )
    by_source = memberships.withColumn("taken", rate * F.col("tokens")).groupBy(
        "source"
    )
    return by_source.agg(
        F.sum("taken").alias("taken"),
        by_domain.cast("array<double>").alias("by_domain"),
    )


def _collect_totals(
    sources: DataFrame, domains: Sequence[str], *metrics: Column
) -> tuple[list[float], np.ndarray]:
    """Sum ``metrics`` and the ``by_domain`` token counts over all sources, and collect them to the driver."""
    columns = *metrics, *(F.col("by_domain")[i] for i in range(len(domains)))
    sums = [total or 0.0 for total in sources.agg(*map(F.sum, columns)).collect()[0]]
    return sums[: len(metrics)], np.array(sums[len(metrics) :])
