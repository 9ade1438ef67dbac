"""Minimum covariance determinant (MCD) estimation for any number of groups, using only DataFrame operations.

The MCD estimate is the mean and covariance of the fixed-size subset of a group's points whose covariance has the
smallest determinant. It is approximated with concentration steps (C-steps; Rousseeuw and Van Driessen, 1999): select
the points closest to the current estimate, then refit. A minimum variance is added to the diagonal as regularization
(Boudt et al., 2020), so the matrix stays invertible for constant features, tiny groups and many near-duplicates.

Each step pre-aggregates moments into narrow distance bins before the shuffle, then selects bins in order of increasing
distance. Individual points are therefore never sorted or collected by group, and no sampling is needed.
"""

import math
from collections.abc import Sequence
from functools import reduce
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count_if,
    expr,
    floor,
    inline,
    least,
    lit,
    log1p,
    struct,
)

from firmatlas.llm.frames import broadcast_if_small, materialize_lookup_table
from firmatlas.operators.lookup import skew_safe_join
from firmatlas.storage import materialize_with_metrics

_BINS_PER_LOG_UNIT = 16
_MIN_IMPROVEMENT = 0.005


def fit_robust_covariance(
    points: DataFrame, min_stddevs: Sequence[float], support_fraction: float = 0.75
) -> DataFrame:
    """Fit a ``centre`` and flattened ``precision`` matrix for each ``group`` in ``points`` (``group``, array ``x``).

    Each group is initialized twice: from its mean and covariance, and from its median. Each run iterates until its log
    determinant stops decreasing, which is guaranteed because ``min_stddevs`` bounds it from below. The estimate with
    the lowest log determinant is returned.
    """
    if not 0.5 <= support_fraction < 1:
        raise ValueError("The support must be at least 0.5 and less than 1")
    dimensions = len(min_stddevs)
    # Trimming a normal sample to its central fraction underestimates the covariance by this factor.
    consistency_factor = support_fraction / chi_square_cdf(
        chi_square_quantile(support_fraction, dimensions), dimensions + 2
    )
    iterations = []
    estimates_df = _starts(points, min_stddevs)
    while True:
        materialized_df, metrics = materialize_with_metrics(
            estimates_df, "covariances", improving=count_if("improving")
        )
        iterations.append(materialized_df)
        if not metrics["improving"]:
            break
        unconverged_df = broadcast_if_small(
            materialized_df.filter("improving"), metrics["improving"]
        )
        moments_df = _trimmed_moments(
            skew_safe_join(points, unconverged_df, ["group"], "inner"),
            dimensions,
            support_fraction,
        )
        estimates_df = _invert_covariance(
            moments_df.select(
                "group",
                "start",
                "before",
                *_estimate_mean_and_covariance(min_stddevs, consistency_factor),
            )
        )
    candidates_df = reduce(DataFrame.unionByName, iterations[1:] or iterations)
    best_estimate = F.min(struct("log_determinant", "centre", "precision")).alias(
        "best"
    )
    return materialize_lookup_table(
        candidates_df.groupBy("group").agg(best_estimate).select("group", "best.*"),
        "robust-estimates",
    )[0]


def squared_mahalanobis_distance(dimensions: int) -> Column:
    """Return the squared Mahalanobis distance of ``x`` from ``centre``, given the ``precision`` matrix."""
    terms = (
        f"{1 + (i != j)} * precision[{i * dimensions + j}] * (x[{i}] - centre[{i}]) * (x[{j}] - centre[{j}])"
        for i, j in combinations_with_replacement(range(dimensions), 2)
    )
    return expr(" + ".join(terms))


def chi_square_cdf(value: float, degrees_of_freedom: int) -> float:
    """Evaluate the chi-square CDF using the series expansion of the lower incomplete gamma function."""
    half_value = value / 2
    shape = degrees_of_freedom / 2
    term_indices = range(int(2 * half_value) + 50)
    return sum(
        math.exp(
            (shape + n) * math.log(half_value) - half_value - math.lgamma(shape + n + 1)
        )
        for n in term_indices
    )


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Invert :func:`chi_square_cdf` by bisection."""
    low, high = 0.0, 100.0 + 4 * degrees_of_freedom
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, degrees_of_freedom) < probability
            else (low, middle)
        )
    return high


def _moment_terms(dimensions: int) -> dict[str, str]:
    pairs = combinations_with_replacement(range(dimensions), 2)
    first_moments = {f"sum_{i}": f"x[{i}]" for i in range(dimensions)}
    return {
        "weight": "1D",
        **first_moments,
        **{f"sum_{i}_{j}": f"x[{i}] * x[{j}]" for i, j in pairs},
    }


def _moment_sums(dimensions: int) -> list[Column]:
    return [
        expr(f"sum({term}) AS {name}")
        for name, term in _moment_terms(dimensions).items()
    ]


def _starts(points: DataFrame, min_stddevs: Sequence[float]) -> DataFrame:
    # Round to a coarse grid to mask the quantile sketch's dependence on row order.
    median_exprs = (
        f"percentile_approx(rint(x[{i}] / {stddev}D), 0.5, 1000) * {stddev}D"
        for i, stddev in enumerate(min_stddevs)
    )
    median = expr(f"array({', '.join(median_exprs)}) AS median")
    group_stats_df = points.groupBy("group").agg(
        median, *_moment_sums(len(min_stddevs))
    )
    min_covariance = [
        stddev**2 * (i == j)
        for i, stddev in enumerate(min_stddevs)
        for j in range(len(min_stddevs))
    ]
    initial_estimates = array(
        struct(
            lit("mean").alias("start"), *_estimate_mean_and_covariance(min_stddevs, 1.0)
        ),
        struct(
            lit("median").alias("start"),
            col("median").alias("centre"),
            lit(min_covariance).alias("covariance"),
        ),
    )
    # Initial estimates are not fitted on a trimmed subset, so the first C-step always counts as an improvement.
    initial_df = _invert_covariance(
        group_stats_df.select(
            "group", inline(initial_estimates), lit(math.inf).alias("before")
        )
    )
    return initial_df.withColumn("log_determinant", lit(math.inf))


def _trimmed_moments(
    points_with_estimates: DataFrame, dimensions: int, support_fraction: float
) -> DataFrame:
    """Sum the moments of each group's closest ``support_fraction`` of points. The boundary bin gets partial weight."""
    group_keys = ["group", "start", "before"]
    distance_bin = floor(
        log1p(squared_mahalanobis_distance(dimensions)) * _BINS_PER_LOG_UNIT
    ).alias("bin")
    grouped_by_bin = points_with_estimates.withColumnRenamed(
        "log_determinant", "before"
    ).groupBy(*group_keys, distance_bin)
    cumulative_window = Window.partitionBy(*group_keys).orderBy("bin")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    excess_weight = F.sum("weight").over(cumulative_window) - ceil(
        F.sum("weight").over(full_window) * support_fraction
    )
    weighted_bins_df = grouped_by_bin.agg(*_moment_sums(dimensions)).withColumn(
        "share", least(lit(1.0), 1 - excess_weight / col("weight"))
    )
    weighted_sums = (
        expr(f"sum(share * {name}) AS {name}") for name in _moment_terms(dimensions)
    )
    return weighted_bins_df.filter("share > 0").groupBy(*group_keys).agg(*weighted_sums)


def _estimate_mean_and_covariance(
    min_stddevs: Sequence[float], consistency_factor: float
) -> list[Column]:
    """Compute the ``centre`` and regularized ``covariance`` columns from the moment sums."""
    indices = range(len(min_stddevs))
    covariance_exprs = (
        f"{consistency_factor}D * (sum_{min(i, j)}_{max(i, j)} - sum_{i} * sum_{j} / weight) / weight"
        f" + {min_stddevs[i] ** 2 * (i == j)}D"
        for i, j in product(indices, indices)
    )
    centre_sql = ", ".join(f"sum_{i} / weight" for i in indices)
    return [
        expr(f"array({centre_sql})").alias("centre"),
        expr(f"array({', '.join(covariance_exprs)})").alias("covariance"),
    ]


def _invert_covariance(estimates: DataFrame) -> DataFrame:
    """Replace ``covariance`` with its inverse and log determinant.

    Uses the sweep operator: sweeping a symmetric matrix on every pivot yields its negated inverse, and the product of
    the pivots is its determinant.
    """
    sweep_sql = """aggregate(sequence(0, n - 1), named_struct('m', covariance, 'log', 0D), (s, k) -> named_struct(
        'm', transform(s.m, (entry, at) -> CASE
            WHEN at = k * n + k THEN -1 / entry
            WHEN at div n = k OR at % n = k THEN entry / s.m[k * n + k]
            ELSE entry - s.m[at - at % n + k] * s.m[k * n + at % n] / s.m[k * n + k] END),
        'log', s.log + ln(s.m[k * n + k])))"""
    with_dimensions_df = estimates.withColumn("n", expr("int(sqrt(size(covariance)))"))
    return with_dimensions_df.withColumn("swept", expr(sweep_sql)).selectExpr(
        "group",
        "start",
        "centre",
        "transform(swept.m, entry -> -entry) AS precision",
        "swept.log AS log_determinant",
        f"swept.log < before - {_MIN_IMPROVEMENT}D AS improving",
    )
