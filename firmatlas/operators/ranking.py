"""Select the top N rows of each group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group sorted by ``order_by``, with a 1-based ``rank`` column.

    Spark pushes the row-number limit into every map task (for ``n`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so skewed groups are truncated before the shuffle.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= n)
