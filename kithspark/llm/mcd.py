"""Robust per-group Mahalanobis distances based on minimum covariance determinant (MCD) estimates.

A group's estimate is the mean and covariance of the half of its points with the smallest covariance
determinant, so up to half of the points can be outliers without masking each other. It is fitted with
concentration steps (C-steps): select the nearest half under the current estimate, then re-estimate.
Each step updates all groups in one pre-aggregated pass, and the matrices are never collected to the driver.
"""

import math
from collections.abc import Iterable, Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithspark.llm.storage import settle
from kithspark.plans.scratch import save_with_metrics
from kithspark.plans.skew import skew_join

# Points are aggregated into narrow distance buckets (shells) to avoid sorting them. The bucket on the
# boundary of the nearest half gets a fractional weight.
SHELLS_PER_LOG_UNIT = 32
# Iteration stops when no group's standard deviations drop, on average, by more than this fraction below
# their minimum so far. They are bounded below, so termination is guaranteed.
TOLERANCE = 0.005


def chi_square_cdf(x: float, dof: int) -> float:
    """Compute the chi-square CDF at ``x`` using the incomplete gamma series."""
    powers = (dof / 2 + n for n in range(int(x) + 100))
    return sum(
        math.exp(power * math.log(x / 2) - x / 2 - math.lgamma(power + 1))
        for power in powers
    )


def chi_square_quantile(share: float, dof: int) -> float:
    """Compute the chi-square quantile for the probability ``share`` by bisection."""
    low, high = 0.0, 100.0 + 4 * dof
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (mid, high) if chi_square_cdf(mid, dof) < share else (low, mid)
    return high


def squared_distance_sql(d: int) -> str:
    """Build SQL for the squared Mahalanobis distance of ``x`` from ``centre``, given a flattened ``precision``."""
    return " + ".join(
        f"{1 if i == j else 2} * precision[{i * d + j}] * (x[{i}] - centre[{i}]) * (x[{j}] - centre[{j}])"
        for i, j in combinations_with_replacement(range(d), 2)
    )


def _sweep_matrix_sql(matrix: str, d: int) -> str:
    """Build SQL to sweep a positive definite matrix on all pivots, giving ``m`` (negated inverse) and ``log_det``."""
    i = f"int(at div {d})"
    j = f"(at % {d})"
    pivot = f"s.m[k * {d + 1}]"
    entry = f"""CASE WHEN {i} = k AND {j} = k THEN -1 / {pivot} WHEN {i} = k OR {j} = k THEN v / {pivot}
        ELSE v - s.m[{i} * {d} + k] * s.m[k * {d} + {j}] / {pivot} END"""
    return f"""aggregate(sequence(0, {d - 1}), named_struct('m', {matrix}, 'log_det', 0D), (s, k) ->
        named_struct('m', transform(s.m, (v, at) -> {entry}), 'log_det', s.log_det + ln({pivot})))"""


def _array_sql(items: Iterable[str]) -> str:
    return f"array({', '.join(items)})"


def _initial_estimates(points: DataFrame, std_floors: Sequence[float]) -> DataFrame:
    """Return two initial estimates per group: medians with the floor variances, and means with the variances."""
    dims = range(len(std_floors))

    def estimate_sql(centre: str, variance: str) -> str:
        diagonal = [f"1 / ({variance.format(i)} + {std_floors[i] ** 2}D)" for i in dims]
        precision = _array_sql(
            diagonal[i] if i == j else "0D" for i, j in product(dims, dims)
        )
        return f"struct({_array_sql(centre.format(i) for i in dims)} AS centre, {precision} AS precision)"

    # Rounding keeps the cardinality low, so the exact median stays cheap regardless of group size.
    starts = _array_sql(
        [
            estimate_sql("median(rint(x[{}] * 100)) / 100", "0"),
            estimate_sql("avg(x[{}])", "var_pop(x[{}])"),
        ]
    )
    return (
        points.groupBy("group")
        .agg(F.expr(f"{starts} AS starts"))
        .selectExpr("group", "posexplode(starts) AS (start, s)")
        .selectExpr(
            "group", "start", "s.centre", "s.precision", "double('inf') AS log_det"
        )
    )


def _concentration_step(
    points: DataFrame, estimates: DataFrame, std_floors: Sequence[float]
) -> DataFrame:
    """Run one C-step per group and start; ``shrinkage`` is the mean decrease in log standard deviation."""
    d = len(std_floors)
    moments = {f"m{i}": f"x[{i}]" for i in range(d)}
    moments |= {
        f"m{i}_{j}": f"x[{i}] * x[{j}]"
        for i, j in combinations_with_replacement(range(d), 2)
    }
    bucket_col = F.expr(
        f"floor(log1p({squared_distance_sql(d)}) * {SHELLS_PER_LOG_UNIT}) AS shell"
    )
    bucket_sums = (
        skew_join(points, estimates, "group")
        .groupBy("group", "start", "log_det", bucket_col)
        .agg(
            F.count("*").alias("n"),
            *(F.expr(f"sum({term}) AS {name}") for name, term in moments.items()),
        )
    )
    support_size = f"(sum(n) OVER (PARTITION BY group, start) + {d + 1}) div 2"
    n_closer = "sum(n) OVER (PARTITION BY group, start ORDER BY shell) - n"
    means = (
        bucket_sums.withColumn(
            "share", F.expr(f"least(({support_size} - ({n_closer})) / n, 1)")
        )
        .filter("share > 0")
        .groupBy("group", "start", "log_det")
        .agg(
            *(
                F.expr(f"sum(share * {name}) / sum(share * n) AS {name}")
                for name in moments
            )
        )
    )
    # Correct for truncation: the central half of a normal distribution underestimates the variance by this factor.
    consistency_factor = 0.5 / chi_square_cdf(chi_square_quantile(0.5, d), d + 2)
    covariance = _array_sql(
        f"{consistency_factor}D * (m{min(i, j)}_{max(i, j)} - m{i} * m{j}) + {std_floors[i] ** 2 * (i == j)}D"
        for i, j in product(range(d), range(d))
    )
    return means.selectExpr(
        "*", f"{_sweep_matrix_sql(covariance, d)} AS swept"
    ).selectExpr(
        "group",
        "start",
        f"{_array_sql(f'm{i}' for i in range(d))} AS centre",
        "transform(swept.m, v -> -v) AS precision",
        "least(log_det, swept.log_det) AS log_det",
        f"(log_det - swept.log_det) / {2 * d} AS shrinkage",
    )


def fit_robust_estimates(points: DataFrame, std_floors: Sequence[float]) -> DataFrame:
    """Fit ``centre`` and ``precision`` to the feature vectors ``x`` of each non-null ``group``.

    ``std_floors`` holds a minimum standard deviation per dimension, whose square is added to the variance.
    This keeps the covariance invertible when a feature is nearly constant. ``points`` is scanned once per step.
    """
    estimates = settle(_initial_estimates(points, std_floors))
    while True:
        next_estimates = _concentration_step(
            points, estimates.drop("shrinkage"), std_floors
        )
        estimates, metrics = save_with_metrics(
            settle, next_estimates, moving=F.count_if(F.col("shrinkage") > TOLERANCE)
        )
        if not metrics["moving"]:
            break
    best_estimate = F.expr(
        "min_by(struct(centre, precision), struct(round(log_det, 6), start)) AS best"
    )
    return estimates.groupBy("group").agg(best_estimate).select("group", "best.*")
