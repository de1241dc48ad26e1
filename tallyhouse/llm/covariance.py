"""Distributed minimum covariance determinant (MCD) estimation for any number of cohorts.

Uses the concentration steps (C-steps) of FAST-MCD (Rousseeuw and Van Driessen, 1999), deterministic
initial estimates as in DetMCD (Hubert et al., 2012), and ridge regularisation as in MRCD (Boudt et
al., 2020). Each step is one aggregation over all points. The matrix algebra runs as column
expressions over one row per cohort, so neither a huge cohort nor millions of cohorts are ever
collected on a single node.
"""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.lookup import broadcast_if_small, lookup
from tallyhouse.sources.scratch import Scratch

_INITIAL_C_STEPS = 2
_BINS_PER_UNIT = 8
_NORMAL_IQR = 1.349
_DISTANCE_BINS_PER_LOG_UNIT = 16
_MAX_DISTANCE_BIN = 160
_LOG_DET_TOLERANCE = 0.01


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF using the series expansion of the incomplete gamma function."""
    shape, half = dof / 2, value / 2
    log_terms = (
        (shape + n) * math.log(half) - half - math.lgamma(shape + n + 1)
        for n in range(1000)
    )
    return sum(map(math.exp, log_terms))


def chi_square_quantile(probability: float, dof: int) -> float:
    """Invert `chi_square_cdf` by bisection."""
    low, high = 0.0, 500.0
    for _ in range(40):
        mid = (low + high) / 2
        is_below = chi_square_cdf(mid, dof) < probability
        low, high = (mid, high) if is_below else (low, mid)
    return high


def fit_mcd(
    points: DataFrame,
    features: Sequence[str],
    support_fraction: float,
    max_steps: int,
    scratch: Scratch,
) -> DataFrame:
    """Fit one model per non-null `cohort`, returning its `center`, Cholesky `factor` and `log_det`.

    Each estimate uses the most concentrated `support_fraction` of the cohort. The identity matrix
    is added to every covariance so that a cohort of identical points does not have zero variance.
    Features must therefore be scaled so that differences below one unit are negligible.
    """
    models = scratch.stage(_initial_estimates(points, features))
    previous_log_det = math.inf
    for step in range(1, max(max_steps, _INITIAL_C_STEPS) + 1):
        refitted = _run_c_step(points, models, features, support_fraction)
        if step == _INITIAL_C_STEPS:
            log_det_window = Window.partitionBy("cohort").orderBy(
                F.round("log_det", 9), "start"
            )
            ranked = refitted.withColumn("rank", F.row_number().over(log_det_window))
            refitted = ranked.filter(F.col("rank") == 1).drop("rank")
        previous_models = models
        models = scratch.stage(refitted)
        scratch.free(previous_models)
        if step >= _INITIAL_C_STEPS:
            mean_log_det = models.agg(F.avg("log_det")).first()[0] or 0.0
            if previous_log_det - mean_log_det < _LOG_DET_TOLERANCE:
                break
            previous_log_det = mean_log_det
    return models


def with_distance(
    points: DataFrame, models: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Add the squared Mahalanobis `distance` to each model of the point's cohort; null if none."""
    dim = len(features)
    joined = lookup(points, broadcast_if_small(models, 8 * dim * (dim + 4)), "cohort")
    whitened = [F.col(f"white_{row}") for row in range(dim)]
    for row, feature in enumerate(features):
        factor_row = F.col("factor")[row]
        explained = sum(factor_row[column] * whitened[column] for column in range(row))
        residual = F.col(feature) - F.col("center")[row] - explained
        joined = joined.withColumn(f"white_{row}", residual / factor_row[row])
    distance = sum(value * value for value in whitened)
    return joined.select(*points.columns, "start", distance.alias("distance"))


def _initial_estimates(points: DataFrame, features: Sequence[str]) -> DataFrame:
    """Build two diagonal initial estimates per cohort: from median/IQR and from mean/variance.

    Both use a coarse histogram per feature, so the result is independent of partitioning.
    """
    value, count = F.col("value"), F.col("count")
    binned = F.array(
        *(F.rint(F.col(x) * _BINS_PER_UNIT) / _BINS_PER_UNIT for x in features)
    )
    mean = F.sum(value * count) / F.sum(count)
    variance = F.sum(value * value * count) / F.sum(count) - mean * mean
    q1, median, q3 = (
        F.percentile(value, quantile, count) for quantile in (0.25, 0.5, 0.75)
    )
    estimates = [(median, F.pow((q3 - q1) / _NORMAL_IQR, 2)), (mean, variance)]
    axis_stats = (
        F.struct("axis", loc.alias("at"), F.sqrt(var + 1).alias("spread"))
        for loc, var in estimates
    )
    diagonal = F.transform(
        "axes",
        lambda axis, row: F.array_append(
            F.array_repeat(F.lit(0.0), row), axis["spread"]
        ),
    )
    return (
        points.select("cohort", F.posexplode(binned).alias("axis", "value"))
        .groupBy("cohort", "axis", "value")
        .count()
        .groupBy("cohort", "axis")
        .agg(F.array(*axis_stats).alias("guesses"))
        .select("cohort", F.posexplode("guesses").alias("start", "guess"))
        .groupBy("cohort", "start")
        .agg(F.sort_array(F.collect_list("guess")).alias("axes"))
        .select(
            "cohort",
            "start",
            F.col("axes.at").alias("center"),
            diagonal.alias("factor"),
        )
    )


def _run_c_step(
    points: DataFrame,
    models: DataFrame,
    features: Sequence[str],
    support_fraction: float,
) -> DataFrame:
    """Run one C-step, refitting each model to its nearest points.

    Points are aggregated into narrow distance bins to avoid sorting a cohort. The bin that
    straddles the support cutoff gets a fractional weight.
    """
    dim = len(features)
    pairs = list(combinations_with_replacement(range(dim), 2))
    moments = {f"m_{i}": F.col(features[i]) for i in range(dim)}
    moments |= {f"m_{i}_{j}": F.col(features[i]) * F.col(features[j]) for i, j in pairs}
    distance_bin = F.least(
        F.floor(F.log1p("distance") * _DISTANCE_BINS_PER_LOG_UNIT),
        F.lit(_MAX_DISTANCE_BIN),
    )
    bin_totals = (
        with_distance(points, models, features)
        .groupBy("cohort", "start", distance_bin.alias("shell"))
        .agg(
            F.count("*").alias("n"),
            *(F.sum(x).alias(name) for name, x in moments.items()),
        )
        .repartition("cohort")
    )
    model_window = Window.partitionBy("cohort", "start")
    preceding_count = F.sum("n").over(model_window.orderBy("shell")) - F.col("n")
    bin_fraction = (
        support_fraction * F.sum("n").over(model_window) - preceding_count
    ) / F.col("n")
    weighted = bin_totals.withColumn(
        "weight", F.least(bin_fraction, F.lit(1.0))
    ).filter(F.col("weight") > 0)
    weight = F.col("weight")
    means = weighted.groupBy("cohort", "start").agg(
        *(
            (F.sum(weight * F.col(m)) / F.sum(weight * F.col("n"))).alias(m)
            for m in moments
        )
    )
    # Consistency correction: truncating a normal distribution shrinks its covariance by this factor.
    consistency_factor = support_fraction / chi_square_cdf(
        chi_square_quantile(support_fraction, dim), dim + 2
    )
    center = [F.col(f"m_{i}") for i in range(dim)]
    covariance = {
        (i, j): consistency_factor * (F.col(f"m_{i}_{j}") - center[i] * center[j])
        + int(i == j)
        for i, j in pairs
    }
    fitted = _with_cholesky_factor(means, covariance, dim).withColumn(
        "center", F.array(center)
    )
    return fitted.select("cohort", "start", "center", "factor", "log_det")


def _with_cholesky_factor(
    df: DataFrame, matrix: dict[tuple[int, int], Column], dim: int
) -> DataFrame:
    """Add the lower Cholesky `factor` and `log_det` of a matrix given by its upper triangle."""

    def residual(row: int, column: int) -> Column:
        dot_product = sum(
            F.col(f"l_{row}_{k}") * F.col(f"l_{column}_{k}") for k in range(column)
        )
        return matrix[column, row] - dot_product

    for column in range(dim):
        pivot = F.sqrt(residual(column, column))
        df = df.withColumns(
            {
                f"l_{row}_{column}": residual(row, column) / pivot
                for row in range(column, dim)
            }
        )
    factor = F.array(
        *(F.array(*(f"l_{i}_{j}" for j in range(i + 1))) for i in range(dim))
    )
    log_det = 2 * sum(F.log(f"l_{i}_{i}") for i in range(dim))
    return df.withColumns({"factor": factor, "log_det": log_det})
