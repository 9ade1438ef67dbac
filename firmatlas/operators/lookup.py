"""An equi-join whose skewed partitions can always be split by adaptive query execution (AQE)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64


def skew_safe_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, which may be heavily skewed on ``keys``, to ``lookup_df``.

    AQE splits a skewed join partition across tasks only if both sides come directly from a shuffle
    and nothing downstream relies on the join's partitioning. A table that was just aggregated by the
    join keys violates the first condition and a downstream aggregation violates the second, silently
    leaving the hot key in a single task. Adding a hash of the keys as an extra join key, and dropping
    it afterwards, satisfies both. The hash also serves as a cheap leading sort key. A lookup table
    that Spark finds to be small is still broadcast.

    The join keys must have the same types on both sides, since the hash depends on the type.
    """
    left_types = dict(df.dtypes)
    right_types = dict(lookup_df.dtypes)
    mismatched_keys = [key for key in keys if left_types[key] != right_types[key]]
    if mismatched_keys:
        raise TypeError(
            f"Join keys differ in type between the two sides: {', '.join(mismatched_keys)}"
        )
    df, lookup_df = (
        side.withColumn("key_hash", xxhash64(*keys)) for side in (df, lookup_df)
    )
    return df.join(lookup_df, ["key_hash", *keys], how).drop("key_hash")
