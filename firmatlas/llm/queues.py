"""Tokenize documents and concatenate them into queues, giving every token a position in its queue."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    explode,
    expr,
    floor,
    lit,
    log2,
    pmod,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    sort_array,
    xxhash64,
)

from firmatlas.llm.frames import get_shuffle_partitions, materialize_lookup_table
from firmatlas.llm.tokens import Tokenizer, token_ids
from firmatlas.operators.lookup import skew_safe_join
from firmatlas.storage import materialize


@dataclass(frozen=True)
class TokenQueues:
    """Tokenized documents with their queue positions, and the token count of each queue.

    ``documents`` replaces the text with packed token ``ids`` of ``id_bytes`` bytes each, their count ``doc_tokens``,
    and the ``position`` of the first token in its ``queue``. ``totals`` has the ``tokens`` of each non-empty ``queue``.
    """

    documents: DataFrame
    totals: DataFrame
    id_bytes: int

    @property
    def lengths(self) -> dict[int, int]:
        """Collect ``totals`` to the driver. Only suitable for a small number of queues."""
        return dict(self.totals.collect())


def build_token_queues(
    documents: DataFrame, tokenizer: Tokenizer, eos_id: int
) -> TokenQueues:
    """Tokenize and materialize ``documents`` (``doc_id``, ``text``, non-null ``queue``), appending ``eos_id`` to each.

    Documents in a queue are ordered by a hash of their id and content, giving a pseudorandom order that is independent
    of the input partitioning. The hash space is split into equal ranges, called blocks. Cumulative sums are computed
    within each block and then across blocks, so that no single task has to process an entire queue.
    """
    id_bytes = 2 if max(tokenizer.vocabulary_size - 1, eos_id) < 2**16 else 4
    ids = concat(
        token_ids(col("text"), tokenizer, id_bytes),
        lit(eos_id.to_bytes(id_bytes, "little")),
    )
    tokenized_df = documents.withColumn("ids", ids).drop("text")
    num_blocks = get_shuffle_partitions(documents)
    block_id = shiftrightunsigned(
        (shiftright("lot", 32) + 2**31) * num_blocks, 32
    ).cast("int")
    bucketed_df = tokenized_df.withColumn(
        "lot", xxhash64(*tokenized_df.columns)
    ).withColumns(
        {"block": block_id, "doc_tokens": expr(f"octet_length(ids) div {id_bytes}")}
    )
    offset_in_block = _exclusive_cumsum(
        "doc_tokens", Window.partitionBy("block", "queue").orderBy("lot", "doc_id")
    )
    positioned_df = (
        bucketed_df.repartitionById(num_blocks, "block")
        .withColumn("position", offset_in_block)
        .drop("lot")
    )
    materialized_df = materialize(positioned_df, "token-ids", compression="zstd")

    block_sizes_df = materialized_df.groupBy("block", "queue").agg(
        F.sum("doc_tokens").alias("block_tokens")
    )
    block_start = _exclusive_cumsum(
        "block_tokens", Window.partitionBy("queue").orderBy("block")
    )
    block_starts_df, _ = materialize_lookup_table(
        block_sizes_df.withColumn("block_start", block_start), "block-starts"
    )
    joined_df = skew_safe_join(
        materialized_df,
        block_starts_df.drop("block_tokens"),
        ["block", "queue"],
        "inner",
    )
    return TokenQueues(
        joined_df.withColumn("position", col("block_start") + col("position")).drop(
            "block", "block_start"
        ),
        block_starts_df.groupBy("queue").agg(F.sum("block_tokens").alias("tokens")),
        id_bytes,
    )


def queue_tree(totals: DataFrame, num_queues: int) -> DataFrame:
    """Build a binary tree whose leaves are the ``num_queues`` queues in ``totals``, without collecting them.

    Each ``queue`` gets a ``leaf`` index and ``subtotals``, the token count under each node on its root-to-leaf path.
    Queues of similar size are adjacent, so that no queue absorbs the rounding error of many smaller ones.
    """
    num_partitions = get_shuffle_partitions(totals)
    bucketed_df = totals.withColumn(
        "bucket",
        pmod(xxhash64("queue"), num_partitions)
        - floor(log2("tokens")) * num_partitions,
    )
    bucket_start = _exclusive_cumsum(
        "count", Window.partitionBy(lit(0)).orderBy("bucket")
    )
    bucket_starts_df = (
        bucketed_df.groupBy("bucket")
        .count()
        .select("bucket", bucket_start.alias("first"))
    )
    ranked_df = bucketed_df.withColumn(
        "rank", row_number().over(Window.partitionBy("bucket").orderBy("queue"))
    )
    leaves_df = skew_safe_join(
        ranked_df, bucket_starts_df, ["bucket"], "inner"
    ).selectExpr("queue", "tokens", "first + rank - 1 AS leaf")

    heights = explode(sequence(lit(0), lit((num_queues - 1).bit_length())))
    paths_df = leaves_df.withColumn("height", heights).withColumn(
        "node", expr("shiftright(leaf, height)")
    )
    nodes_df = paths_df.groupBy("height", "node").agg(F.sum("tokens").alias("subtotal"))
    subtotals = sort_array(collect_list("subtotal"), asc=False).alias("subtotals")
    tree_df = (
        skew_safe_join(paths_df, nodes_df, ["height", "node"], "inner")
        .groupBy("queue", "leaf")
        .agg(subtotals)
    )
    return materialize_lookup_table(tree_df, "queue-tree")[0]


def _exclusive_cumsum(column: str, window_spec: WindowSpec) -> Column:
    return F.sum(column).over(
        window_spec.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - col(column)
