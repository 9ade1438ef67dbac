"""Estimate an error radius for nearest-house-number matches using binned quantile regression.

The error has two drivers. Along a single street, it grows with the gap between house numbers. When
a postcode spans several streets, the nearest number is often on a different street and the error is
an outlier. The model first estimates the outlier rate of each postcode, then computes the error
quantile for each class of outlier rate and number gap. Coordinates are never used as features.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expm1,
    floor,
    lit,
    log1p,
    log2,
    percentile_approx,
    right,
    when,
)

from firmatlas.functions.address import is_town_wide
from firmatlas.geocoding.point_quality import POSTCODE_KEY
from firmatlas.operators.lookup import skew_safe_join
from firmatlas.storage import materialize

# Addresses whose house number ends in one of these digits form the test split.
HELD_OUT_DIGITS = ("3", "8")

# An error is an outlier if it exceeds this base distance plus an allowance per unit of house number gap.
OUTLIER_BASE_M = 100
OUTLIER_M_PER_NUMBER = 5

# Pseudocount for smoothing a postcode's outlier rate towards the rate of similar postcodes.
PRIOR_PSEUDOCOUNT = 8
OUTLIER_RATE_CLASS_LIMITS = (0.02, 0.05, 0.1, 0.2, 0.5)

# Pseudocount for smoothing a class's radius towards the radius of the next coarser grouping.
BACKOFF_PSEUDOCOUNT = 10
BACKOFF_GROUPINGS = (("wildness_class", "gap_class"), ("wildness_class",), ())


def estimate_error_radii(errors: DataFrame, confidence: float = 0.9) -> DataFrame:
    """Add ``data_split`` and ``radius_m`` to holdout errors, fitting only on the errors of the train split."""
    split = when(
        right("house_number", lit(1)).isin(*HELD_OUT_DIGITS), "test"
    ).otherwise("train")
    df = _with_error_classes(
        materialize(errors.withColumn("data_split", split), "holdout-errors")
    )
    class_keys = [
        concat_ws("/", lit(depth), *grouping)
        for depth, grouping in enumerate(BACKOFF_GROUPINGS)
    ]
    radii = (
        df.filter("data_split = 'train'")
        .select(explode(array(*class_keys)).alias("class"), "error_m")
        .groupBy("class")
        .agg(
            percentile_approx("error_m", confidence).alias("class_radius"),
            count("*").alias("class_size"),
        )
    )
    radii = materialize(radii, "class-radii")

    # Radii span orders of magnitude, so smooth them in log space.
    class_weight = col("class_size") / (col("class_size") + BACKOFF_PSEUDOCOUNT)
    smoothed_radius = expm1(
        class_weight * log1p("class_radius") + (1 - class_weight) * log1p("radius_m")
    )
    df = df.withColumn("radius_m", lit(None).cast("double"))
    for class_key in reversed(class_keys):
        df = skew_safe_join(df.withColumn("class", class_key), radii, ["class"])
        df = df.withColumn(
            "radius_m", coalesce(smoothed_radius, "radius_m", "class_radius")
        ).drop(*radii.columns)
    return df.select(
        *errors.columns,
        "data_split",
        coalesce("radius_m", _outlier_threshold_m()).alias("radius_m")
    )


def _outlier_threshold_m() -> Column:
    return OUTLIER_BASE_M + OUTLIER_M_PER_NUMBER * col("number_gap")


def _with_error_classes(df: DataFrame) -> DataFrame:
    is_train = col("data_split") == "train"
    df = df.withColumns(
        {
            "example": is_train.cast("int"),
            "wild": (is_train & (col("error_m") > _outlier_threshold_m())).cast("int"),
        }
    )
    postcode_stats = (
        df.groupBy(*POSTCODE_KEY)
        .agg(
            F.sum("example").alias("examples"),
            F.sum("wild").alias("wilds"),
            floor(log2(count("*"))).alias("size_class"),
        )
        .withColumn("is_town_wide", is_town_wide())
    )
    postcode_stats = materialize(postcode_stats, "postcode-wildness")
    prior_keys = ["is_town_wide", "size_class"]
    priors = postcode_stats.groupBy(*prior_keys).agg(
        (F.sum("wilds") / (F.sum("examples") + PRIOR_PSEUDOCOUNT)).alias("prior")
    )
    # Leave-one-out: exclude a train row's own error so that it is classified like an unseen row.
    outlier_rate = (col("wilds") - col("wild") + PRIOR_PSEUDOCOUNT * col("prior")) / (
        col("examples") - col("example") + PRIOR_PSEUDOCOUNT
    )
    return skew_safe_join(
        df,
        skew_safe_join(
            postcode_stats, materialize(priors, "wildness-priors"), prior_keys
        ),
        POSTCODE_KEY,
    ).withColumns(
        {
            "wildness_class": reduce(
                operator.add,
                (
                    (outlier_rate > limit).cast("int")
                    for limit in OUTLIER_RATE_CLASS_LIMITS
                ),
            ),
            "gap_class": floor(log2("number_gap")),
        }
    )
