"""Write and read binary token shards stored in pre-shuffled training order.

A shard contains only fixed-stride sequences of little-endian token ids. A trainer reads the shards sequentially
and can resume from any step by computing its byte offset.
"""

import json
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    col,
    expr,
    floor,
    greatest,
    inline,
    lit,
    substring,
)

from firmatlas.llm.batches import to_byte_buffer, rebatch_by_key
from firmatlas.llm.feistel import permute
from firmatlas.llm.frames import get_shuffle_partitions
from firmatlas.llm.queues import build_token_queues
from firmatlas.llm.tokens import Tokenizer
from firmatlas.storage import (
    SHUFFLE_CLEANUP_SETTINGS,
    brief_scratch,
    has_data_files,
    session_settings,
)
from firmatlas.workers import resolve_arrow_path, register_pickle_by_value

register_pickle_by_value(__name__)

INDEX_SCHEMA = "slot long, sequence_id long, shard long, byte_offset long, n_tokens long, crc32 long"


@dataclass(frozen=True)
class ShardLayout:
    """Metadata a reader needs to locate a slot (a position in training order). Stored as ``layout.json``."""

    sequences: int
    sequence_length: int
    sequences_per_shard: int
    id_bytes: int
    pad_id: int
    key: str

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_length * self.id_bytes

    @property
    def shards(self) -> int:
        """The number of shard files."""
        return -(-self.sequences // self.sequences_per_shard)


def write_training_order(
    documents_df: DataFrame,
    tokenizer: Tokenizer,
    end_id: int,
    folder: str,
    key: str,
    sequence_length: int = 2048,
    sequences_per_shard: int = 4096,
    num_waves: int = 4,
) -> DataFrame:
    """Write all documents (``doc_id``, ``text``) to a new ``folder`` as token sequences shuffled by ``key``.

    Documents are concatenated, each followed by ``end_id``, and split into sequences; the last is padded with
    ``end_id``. A keyed permutation assigns each sequence a slot, and each contiguous slot range forms a shard, which
    must fit in one task's memory. Shards are written in up to ``num_waves`` passes, so shuffle files hold only one
    pass's tokens at a time. Output is byte-identical for the same rows and key regardless of partitioning. Shards are
    committed by rename, so failed or retried tasks are safe. ``layout.json`` is written last as a completion marker.

    Returns the index, also stored under ``index``, with one row per ``slot``: the pre-shuffle ``sequence_id``,
    ``shard``, ``byte_offset``, ``n_tokens`` excluding padding and the ``crc32`` of the padded sequence.

    Null or empty text yields only ``end_id``, and long text spans multiple sequences. Duplicate rows and null ids are
    written normally, extra columns are ignored, and empty input produces a layout with no shards.
    """
    spark = documents_df.sparkSession
    if has_data_files(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    file_system, path = resolve_arrow_path(folder)
    file_system.create_dir(path)
    with brief_scratch(spark), session_settings(spark, SHUFFLE_CLEANUP_SETTINGS):
        token_queues = build_token_queues(
            documents_df.select("doc_id", "text", lit(0).alias("queue")),
            tokenizer,
            end_id,
        )
        num_sequences = -(-token_queues.lengths.get(0, 0) // sequence_length)
        layout = ShardLayout(
            num_sequences,
            sequence_length,
            sequences_per_shard,
            token_queues.id_bytes,
            end_id,
            key,
        )
        chunks_df = _assign_slots(token_queues.documents, layout)
        shards_per_wave = max(1, -(-layout.shards // num_waves))
        num_partitions = min(shards_per_wave, get_shuffle_partitions(documents_df))
        for first_shard in range(0, max(1, layout.shards), shards_per_wave):
            shard_in_wave = col("shard") - first_shard
            wave_df = chunks_df.filter(shard_in_wave.between(0, shards_per_wave - 1))
            partition_id = floor(shard_in_wave * num_partitions / shards_per_wave).cast(
                "int"
            )
            wave_df = wave_df.repartitionById(
                num_partitions, partition_id
            ).sortWithinPartitions("slot", "offset")
            index_df = wave_df.mapInArrow(
                partial(_write_shards, folder, layout), INDEX_SCHEMA
            )
            index_df.write.mode("append").parquet(f"{folder}/index")
    _write_atomically(f"{folder}/layout.json", json.dumps(asdict(layout)).encode())
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def read_layout(folder: str) -> ShardLayout:
    """Read the shard layout from a fully written output folder."""
    file_system, path = resolve_arrow_path(f"{folder}/layout.json")
    with file_system.open_input_stream(path) as stream:
        return ShardLayout(**json.loads(stream.read()))


def read_training_order(folder: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield training sequences starting at ``first_slot``, using one seek followed by sequential reads."""
    layout = read_layout(folder)
    slot = first_slot
    while slot < layout.sequences:
        shard, slot_in_shard = divmod(slot, layout.sequences_per_shard)
        end_slot = min(layout.sequences, (shard + 1) * layout.sequences_per_shard)
        file_system, path = resolve_arrow_path(shard_path(folder, shard))
        with file_system.open_input_file(path) as stream:
            stream.seek(slot_in_shard * layout.stride)
            for _ in range(slot, end_slot):
                yield np.frombuffer(
                    stream.read(layout.stride),
                    f"<u{layout.id_bytes}",
                    layout.sequence_length,
                )
        slot = end_slot


def shard_path(folder: str, shard: int) -> str:
    """Return the file path of a shard."""
    return f"{folder}/shard-{shard:08d}.bin"


def _assign_slots(tokenized_df: DataFrame, layout: ShardLayout) -> DataFrame:
    """Split documents into chunks at sequence boundaries and add each sequence's slot and shard."""

    @arrow_udf("array<long>")
    def compute_slots(sequence_ids: pa.Array) -> pa.Array:
        slots = permute(sequence_ids.flatten().to_numpy(), layout.sequences, layout.key)
        return pa.ListArray.from_arrays(
            np.append(0, np.cumsum(sequence_ids.value_lengths())), slots
        )

    sequence_length = layout.sequence_length
    id_bytes = layout.id_bytes
    spanned_sequences = expr(
        f"sequence(position div {sequence_length}, (position + doc_tokens - 1) div {sequence_length})"
    )
    with_slots_df = tokenized_df.withColumns(
        {"sequence_id": spanned_sequences, "slot": compute_slots(spanned_sequences)}
    )
    sequence_start = col("sequence_id") * sequence_length
    chunk_start = greatest("position", sequence_start)
    offset_in_doc = chunk_start - col("position")
    max_tokens = sequence_start + sequence_length - chunk_start
    return with_slots_df.select(
        "position", "ids", inline(arrays_zip("sequence_id", "slot"))
    ).select(
        "sequence_id",
        "slot",
        expr(f"slot div {layout.sequences_per_shard}").alias("shard"),
        (chunk_start - sequence_start).alias("offset"),
        substring(
            "ids",
            (offset_in_doc * id_bytes + 1).cast("int"),
            (max_tokens * id_bytes).cast("int"),
        ).alias("ids"),
    )


def _write_shards(
    folder: str, layout: ShardLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write the shards of a range partition one at a time and yield their index rows."""
    for chunks in rebatch_by_key(batches, "shard"):
        data, bounds = to_byte_buffer(chunks["ids"])
        _, slot_starts = np.unique(chunks["slot"].to_numpy(), return_index=True)
        n_tokens = np.diff(bounds[slot_starts], append=len(data)) // layout.id_bytes
        sequences = np.full(
            (len(slot_starts), layout.sequence_length),
            layout.pad_id,
            f"<u{layout.id_bytes}",
        )
        sequences[np.arange(layout.sequence_length) < n_tokens[:, None]] = data.view(
            sequences.dtype
        )
        _write_atomically(
            shard_path(folder, chunks["shard"][0].as_py()), sequences.data
        )
        index = {
            name: chunks[name].take(slot_starts)
            for name in ("slot", "sequence_id", "shard")
        }
        index["byte_offset"] = np.arange(len(slot_starts)) * layout.stride
        yield pa.record_batch(
            {
                **index,
                "n_tokens": n_tokens,
                "crc32": [zlib.crc32(ids) for ids in sequences],
            }
        )


def _write_atomically(location: str, content: bytes | memoryview) -> None:
    """Write to a unique hidden temporary file, then rename it so readers never see a partial file."""
    file_system, path = resolve_arrow_path(location)
    temp_path = f"{path.rpartition('/')[0]}/.{uuid4().hex}.partial"
    with file_system.open_output_stream(temp_path) as stream:
        stream.write(content)
    file_system.move(temp_path, path)
