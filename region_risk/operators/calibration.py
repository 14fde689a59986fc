"""Logistic calibration of raw scores (Platt, 1999), fitted for all groups at once.

Each Newton iteration is a single aggregation over the cases. The coefficients stay in a DataFrame
with one row per group, so neither a large group nor a large number of groups has to fit on a
single node.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    exp,
    first,
    greatest,
    least,
    lit,
    log,
    log1p,
    struct,
    try_divide,
    when,
)

from region_risk.operators.metrics import is_severe
from region_risk.session import MAX_BROADCAST_ROWS
from region_risk.sources.scratch import (
    materialize,
    materialize_with_figures,
    own_scratch,
)

_STEPS_PER_CONVERGENCE_CHECK = 4
_MAX_STEPS = 200
# The fitted log-odds are level + steepness * (score - centre) / spread.
_STATE_COLUMNS = [
    "centre",
    "spread",
    "level",
    "steepness",
    "level_step",
    "steepness_step",
    "best_loss",
]


def calibrate_scores(
    cases: DataFrame, by: Sequence[str], tolerance: float = 1e-7
) -> DataFrame:
    """Fit ``1 / (1 + exp(-(intercept + slope * score)))`` per group by maximum likelihood.

    The coefficients are null if the likelihood has no unique finite maximum. Unless the positive
    and negative scores overlap, the classes are separable and a steeper curve always fits better.
    """
    by = list(by)
    with own_scratch(cases.sparkSession) as persist_result:
        samples = materialize(
            cases.select(*by, "score", is_severe().alias("is_positive"))
        )
        group_stats, metrics = materialize_with_figures(
            _compute_group_stats(samples, by), n=count("*")
        )
        fits = _fit_logistic_curves(
            samples, group_stats, by, tolerance, metrics["n"] <= MAX_BROADCAST_ROWS
        )
        slope = col("steepness") / col("spread")
        intercept = col("level") - slope * col("centre")
        coefficients = fits.select(
            *by, intercept.alias("intercept"), slope.alias("slope")
        )
        return persist_result(
            group_stats.select(*by, "n_cases", "n_positive").join(
                coefficients, by, "left"
            )
        )


def _fit_logistic_curves(
    samples: DataFrame,
    group_stats: DataFrame,
    by: list[str],
    tolerance: float,
    can_broadcast: bool,
) -> DataFrame:
    """Run Newton's method until every group has converged.

    If the fits are too large to broadcast, they are materialized after every step. Spark can split
    a skewed group when the join is against a materialized table and the following aggregation has
    its own shuffle.
    """
    n_negative = col("n_cases") - col("n_positive")
    initial_params = {
        "level": log(col("n_positive") / n_negative),
        "steepness": lit(0.0),
    }
    initial_steps = {"level_step": lit(0.0), "steepness_step": lit(0.0)}
    fits = group_stats.filter("has_maximum").withColumns(
        initial_params | initial_steps | {"best_loss": lit(float("inf"))}
    )
    group_key = struct(*by).alias("group")
    agg_exprs = _likelihood_aggregates()
    next_state = _newton_step(tolerance)
    steps_per_check = _STEPS_PER_CONVERGENCE_CHECK if can_broadcast else 1
    for _ in range(_MAX_STEPS // steps_per_check):
        for _ in range(steps_per_check):
            joined = samples.join(broadcast(fits) if can_broadcast else fits, by)
            fits = (
                joined.groupBy(group_key).agg(*agg_exprs).select("group.*", *next_state)
            )
        fits, metrics = materialize_with_figures(
            fits, n_moving=count_if(~col("is_settled"))
        )
        if not metrics["n_moving"]:
            return fits
    raise ArithmeticError(
        f"the calibration of {metrics['n_moving']} groups did not converge"
    )


def _compute_group_stats(samples: DataFrame, by: list[str]) -> DataFrame:
    """Compute each group's counts, class overlap and score scaling parameters.

    The curve rises where the two classes overlap. Centring scores on the midpoint of that range
    (``centre``) and scaling by the full score range (``spread``) keeps the steps well conditioned.
    """
    pos_score = when(col("is_positive"), col("score"))
    neg_score = when(~col("is_positive"), col("score"))
    has_maximum = (F.max(neg_score) > F.min(pos_score)) & (
        F.max(pos_score) > F.min(neg_score)
    )
    overlap_start = greatest(F.min(pos_score), F.min(neg_score))
    overlap_end = least(F.max(pos_score), F.max(neg_score))
    return samples.groupBy(*by).agg(
        count("*").alias("n_cases"),
        count_if("is_positive").alias("n_positive"),
        has_maximum.alias("has_maximum"),
        ((overlap_start + overlap_end) / 2).alias("centre"),
        (F.max("score") - F.min("score")).alias("spread"),
    )


def _likelihood_aggregates() -> list[Column]:
    """Build aggregates for a group's state, log loss, negative gradient ``g`` and Hessian ``h``."""
    x = (col("score") - col("centre")) / col("spread")
    sign = when(col("is_positive"), 1.0).otherwise(-1.0)
    margin = sign * (col("level") + col("steepness") * x)
    error_prob = 1 / (1 + exp(margin))
    weight = error_prob * (1 - error_prob)
    return [
        *(first(name).alias(name) for name in _STATE_COLUMNS),
        F.sum(log1p(exp(-F.abs(margin))) + greatest(-margin, lit(0.0))).alias("loss"),
        F.sum(sign * error_prob).alias("g0"),
        F.sum(sign * error_prob * x).alias("g1"),
        F.sum(weight).alias("h00"),
        F.sum(weight * x).alias("h01"),
        F.sum(weight * x * x).alias("h11"),
    ]


def _newton_step(tolerance: float) -> list[Column]:
    """Build the next state: take a Newton step, or backtrack by half if the last step overshot."""
    g0, g1, h00, h01, h11 = (col(name) for name in ("g0", "g1", "h00", "h01", "h11"))
    determinant = h00 * h11 - h01 * h01
    # The relative tolerance stops floating-point noise from causing backtracking near the optimum.
    improved = (col("loss") <= col("best_loss") * (1 + 1e-9)) & (determinant > 0)
    newton_steps = {
        "level": try_divide(h11 * g0 - h01 * g1, determinant),
        "steepness": try_divide(h00 * g1 - h01 * g0, determinant),
    }
    state = {name: col(name) for name in _STATE_COLUMNS}
    state["best_loss"] = when(improved, col("loss")).otherwise(col("best_loss"))
    state["is_settled"] = improved
    for name, step in newton_steps.items():
        half_step = col(f"{name}_step") / 2
        state[name] += when(improved, step).otherwise(-half_step)
        state[f"{name}_step"] = when(improved, step).otherwise(half_step)
        state["is_settled"] &= F.abs(step) <= tolerance * (1 + F.abs(col(name)))
    return [value.alias(name) for name, value in state.items()]
