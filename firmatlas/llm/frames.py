"""DataFrame helpers shared by the corpus operators."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    count,
    from_json,
    inline,
    lit,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import StructType

from firmatlas.storage import materialize_with_metrics

MAX_BROADCAST_ROWS = 100_000


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if ``body`` uses it inside an array lambda."""
    return transform(array(value), lambda bound_value: body(bound_value))[0]


def row_key(documents: DataFrame, *columns: str) -> Column:
    """Build a composite key of id, text hash and ``columns`` to distinguish documents with null or duplicate ids."""
    text_hash = xxhash64(documents["text"]).alias("text_hash")
    return struct(
        documents["doc_id"], text_hash, *(documents[name] for name in columns)
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if ``row_count`` is within the limit; otherwise joins shuffle as usual.

    Assumes that the rows are narrow.
    """
    return broadcast(df) if row_count <= MAX_BROADCAST_ROWS else df


def materialize_lookup_table(df: DataFrame, purpose: str) -> tuple[DataFrame, int]:
    """Materialize a narrow lookup table and return it with its row count; see :func:`broadcast_if_small`."""
    materialized_df, metrics = materialize_with_metrics(df, purpose, rows=count("*"))
    return broadcast_if_small(materialized_df, metrics["rows"]), metrics["rows"]


def create_literal_table(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a lookup table from literal rows. Unlike ``createDataFrame``, this needs no Python on executors."""
    column_names = StructType.fromDDL(schema).names
    records = from_json(
        lit(json.dumps([dict(zip(column_names, row)) for row in rows])),
        f"array<struct<{schema}>>",
    )
    return broadcast_if_small(
        spark.range(0, 1, numPartitions=1).select(inline(records)), len(rows)
    )
