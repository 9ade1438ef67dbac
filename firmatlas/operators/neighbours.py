"""Find the nearest known values below and above a value, as the basis of a nearest (as-of) join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    floor,
    isnotnull,
    lag,
    lit,
    log1p,
    min_by,
    signum,
    struct,
    when,
)

BLOCK_WIDTH = 4096

# Beyond this many blocks from zero, block width grows with the value. This limits a key to fewer
# than 750,000 blocks on each side of zero across the full range of doubles.
_LINEAR_BLOCKS = 1024


def with_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    strict: bool = False,
    block_width: float = BLOCK_WIDTH,
) -> DataFrame:
    """Return each query row with the nearest points ``below`` and ``above`` it that share its keys.

    ``df`` must have non-null ``keys`` and three more columns: ``value``, a non-null double; ``point``,
    a payload that is null for query-only rows; and ``wanted``, true for the query rows to return.
    Duplicates should be aggregated beforehand.

    ``below`` and ``above`` are structs of ``value`` and ``point``, or null if that side has no point. Ties
    between points of equal value are broken by the smallest payload. An exact match on the row's value
    counts as both neighbours, or as neither if ``strict`` is set.

    This avoids generating candidate pairs or sorting a whole key in one task. Values are bucketed into range
    blocks that are scanned independently, and only each block's lowest and highest points are shared across blocks.
    """
    passthrough_cols = [
        name for name in df.columns if name not in (*keys, "value", "point", "wanted")
    ]
    # Pack the passthrough columns into a struct so both branches below read the same columns and reuse one shuffle.
    blocks = df.select(
        *keys,
        _block_id(col("value"), block_width).alias("block"),
        "value",
        "point",
        when(col("wanted"), struct(*passthrough_cols)).alias("wanted"),
    ).repartition(*keys, "block")
    window = Window.partitionBy(*keys, "block").orderBy(
        "value", col("point").asc_nulls_last()
    )
    block_neighbours = (
        _find_strict_block_neighbours(blocks, window)
        if strict
        else _find_block_neighbours(blocks, window)
    )
    return (
        block_neighbours.filter("wanted IS NOT NULL")
        .join(_find_cross_block_neighbours(blocks, keys), [*keys, "block"], "left")
        .select(
            *keys,
            "wanted.*",
            "value",
            "point",
            coalesce("below", "below_block").alias("below"),
            coalesce("above", "above_block").alias("above"),
        )
    )


def nearest_neighbour() -> Column:
    """Return whichever of ``below`` and ``above`` is closer to ``value``, preferring ``above`` on a tie."""
    value = col("value")
    below = col("below")
    above = col("above")
    return when(
        above.isNull() | (value - below["value"] < above["value"] - value), below
    ).otherwise(above)


def _point_with_value() -> Column:
    return when(isnotnull("point"), struct("value", "point"))


def _highest_point() -> Column:
    return min_by(
        _point_with_value(), when(isnotnull("point"), struct(-col("value"), "point"))
    )


def _find_block_neighbours(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Find neighbours within each block. Points must sort before query-only rows with the same value."""
    windowed = df.withColumn("mark", _point_with_value()).withColumns(
        {
            "below": _highest_point().over(
                window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
            "ahead": expr("lead(mark) IGNORE NULLS").over(window),
        }
    )
    return windowed.withColumn("above", expr("if(below.value = value, below, ahead)"))


def _find_strict_block_neighbours(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Find neighbours within each block, excluding exact matches. Only the first point of each value is a candidate."""
    is_first_of_value = ~lag("value").over(window).eqNullSafe(col("value"))
    windowed = df.withColumn(
        "mark", when(is_first_of_value, _point_with_value())
    ).withColumns(
        {
            "one_back": expr("lag(mark, 1) IGNORE NULLS").over(window),
            "two_back": expr("lag(mark, 2) IGNORE NULLS").over(window),
            "above": expr("lead(mark) IGNORE NULLS").over(window),
        }
    )
    return windowed.withColumn(
        "below", expr("if(one_back.value = value, two_back, one_back)")
    )


def _block_id(value: Column, width: float) -> Column:
    """Return a block ID that is monotonically non-decreasing in ``value``."""
    log_scaled = (
        signum(value) * log1p(F.abs(value) / (width * _LINEAR_BLOCKS)) * _LINEAR_BLOCKS
    )
    return coalesce(floor(log_scaled), lit(0))


def _find_cross_block_neighbours(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For each block containing a query row, find the nearest points in the preceding and following blocks."""
    block_bounds = df.groupBy(*keys, "block").agg(
        F.min(_point_with_value()).alias("lowest"),
        _highest_point().alias("highest"),
        (count("wanted") > 0).alias("wanted"),
    )
    window = Window.partitionBy(*keys).orderBy("block")
    neighbours = block_bounds.select(
        *keys,
        "block",
        "wanted",
        expr("lag(highest, 1) IGNORE NULLS").over(window).alias("below_block"),
        expr("lead(lowest, 1) IGNORE NULLS").over(window).alias("above_block"),
    )
    return neighbours.filter(
        "wanted AND (below_block IS NOT NULL OR above_block IS NOT NULL)"
    ).drop("wanted")
