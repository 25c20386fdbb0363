"""Separate item effects from rater bias using ridge regression."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from linernotes.errors import LinerNotesError
from linernotes.operators.partitioning import skew_join
from linernotes.sources import scratch

MAX_STEPS = 1000


def _sum_per_item(edges: DataFrame, raters: DataFrame, value_col: str) -> DataFrame:
    """Sum a rater column over each item's ratings, as ``pull``."""
    joined = skew_join(edges, raters.select("rater", value_col), "rater")
    return joined.groupBy("item").agg(expr(f"sum(ratings * {value_col}) AS pull"))


def _solve_rater_effects(
    edges: DataFrame,
    raters: DataFrame,
    stage: scratch.Stage,
    shrinkage: float,
    tolerance: float,
) -> DataFrame:
    """Solve for the rater effects by preconditioned conjugate gradients, with the item effects eliminated.

    Uses the Chronopoulos and Gear (1989) variant, which needs one pass over the item-rater edges and one
    global reduction per iteration. The matrix's eigenvalues are at least ``shrinkage``, and it is diagonally
    dominant by that margin, so the largest residual gives a bound on the error of any effect.
    """
    state = raters.selectExpr("*", "0D AS effect", "0D AS direction", "0D AS change")
    prev_gamma = prev_alpha = None
    for _ in range(MAX_STEPS):
        preconditioned = state.withColumn("guess", expr("residual / diagonal"))
        edges_with_sums = skew_join(
            edges, _sum_per_item(edges, preconditioned, "guess"), "item"
        )
        rater_sums = edges_with_sums.groupBy("rater").agg(
            expr("sum(ratings * pull / item_weight) AS echo")
        )
        state = stage(
            preconditioned.join(rater_sums, "rater")
            .withColumn("image", expr("weight * guess - echo"))
            .drop("echo")
        )
        gamma, delta, max_residual = state.selectExpr(
            "sum(residual * guess)",
            "sum(image * guess)",
            "coalesce(max(abs(residual)), 0)",
        ).first()
        if max_residual <= shrinkage * tolerance:
            return state
        beta = gamma / prev_gamma if prev_gamma else 0.0
        alpha = (
            gamma / (delta - beta * gamma / prev_alpha) if prev_alpha else gamma / delta
        )
        direction = col("guess") + beta * col("direction")
        change = col("image") + beta * col("change")
        state = state.withColumns(
            {
                "direction": direction,
                "change": change,
                "effect": col("effect") + alpha * direction,
                "residual": col("residual") - alpha * change,
            }
        )
        prev_gamma, prev_alpha = gamma, alpha
    raise LinerNotesError(f"the rater effects did not settle in {MAX_STEPS} steps")


def fit_two_way_effects(
    ratings: DataFrame, shrinkage: float, tolerance: float = 1e-8
) -> DataFrame:
    """Fit ``score = mean + item effect + rater effect`` with an L2 penalty of ``shrinkage`` on the effects.

    ``ratings`` has ``item``, ``rater`` and ``score``. Returns each item's ``observations``,
    ``mean_score`` and ``adjusted_score``: the global mean plus its effect, within ``tolerance`` of the exact
    fit. Items and raters both stay distributed; only three aggregates per iteration are collected to the driver.
    """
    if shrinkage <= 0:
        raise ValueError("without a positive shrinkage the effects are not unique")
    spark = ratings.sparkSession
    with scratch.temporary_stage(spark) as stage:
        pairs = ratings.groupBy("item", "rater")
        pair_totals = stage(
            pairs.agg(count("*").alias("ratings"), F.sum("score").alias("points"))
        )
        global_mean = pair_totals.selectExpr(
            "coalesce(try_divide(sum(points), sum(ratings)), 0)"
        ).first()[0]
        pair_totals = pair_totals.withColumn(
            "excess", col("points") - global_mean * col("ratings")
        )
        items = pair_totals.groupBy("item").agg(
            F.sum("ratings").alias("observations"),
            (F.sum("ratings") + shrinkage).alias("item_weight"),
            expr("sum(points) / sum(ratings) AS mean_score"),
            F.sum("excess").alias("item_excess"),
        )
        edges = stage(skew_join(pair_totals, items, "item"))
        raters = edges.groupBy("rater").agg(
            (F.sum("ratings") + shrinkage).alias("weight"),
            (expr("sum(ratings - ratings / item_weight * ratings)") + shrinkage).alias(
                "diagonal"
            ),
            expr("sum(excess - ratings * item_excess / item_weight) AS residual"),
        )
        rater_effects = _solve_rater_effects(edges, raters, stage, shrinkage, tolerance)
        adjusted_score = (
            global_mean + expr("(item_excess - pull) / item_weight")
        ).alias("adjusted_score")
        fitted = items.join(_sum_per_item(edges, rater_effects, "effect"), "item")
        return scratch.stage(
            fitted.select("item", "observations", "mean_score", adjusted_score)
        )
