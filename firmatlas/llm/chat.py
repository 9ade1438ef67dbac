"""Chat transcripts rebuilt from event logs, and rendered for training with a loss mask."""

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    desc,
    expr,
    isnotnull,
    lag,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from firmatlas.llm.frames import let, materialize_lookup_table
from firmatlas.operators.lookup import skew_safe_join
from firmatlas.storage import materialize
from firmatlas.workers import register_pickle_by_value

register_pickle_by_value(__name__)

# These events discard all earlier text of the message.
SUPERSEDING_EVENT_KINDS = ("message", "edit", "regenerate", "delete")

TURNS_PER_PART = 256

_DIGEST_FIELDS = {
    "conv_id": pa.int64(),
    "n_turns": pa.int64(),
    "turns_sha256": pa.string(),
    "loss_chars": pa.int64(),
    "loss_sha256": pa.string(),
    "formatted_chars": pa.int64(),
}


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a turn as ``start`` role ``separator`` text ``end``.

    Within roles and texts, markers and ``reserved`` strings are escaped with a backslash after their first character,
    and backslashes are doubled. This prevents message content from injecting a turn, and is fully reversible.
    """

    start: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")

    def __post_init__(self) -> None:
        first_chars = {control[:1] for control in self._controls}
        if any(
            len(control) < 2 or "\\" in control or first_chars & set(control[1:])
            for control in self._controls
        ):
            raise ValueError(
                "Control strings need two characters or more, no backslash, and no opening sign inside"
            )

    def escape(self, text: Column) -> Column:
        """Escape all control strings and backslashes in ``text``."""
        lookarounds = (
            f"(?<={re.escape(control[0])})(?={re.escape(control[1:])})"
            for control in self._controls
        )
        first_chars = re.escape(
            "".join(sorted({control[0] for control in self._controls}))
        )
        return regexp_replace(
            text, rf"[\\{first_chars}](?:(?<=\\)|{'|'.join(lookarounds)})", r"$0\\"
        )

    def unescape(self, text: Column) -> Column:
        """Reverse :meth:`escape`."""
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse rendered text into an array of turns with the original ``role`` and ``text``."""

        def parse_turn(fields: Column) -> Column:
            return struct(
                self.unescape(fields[0]).alias("role"),
                self.unescape(fields[1]).alias("text"),
            )

        bodies = regexp_extract_all(
            formatted, lit(f"(?s){re.escape(self.start)}(.*?){re.escape(self.end)}")
        )
        return transform(
            bodies,
            lambda body: let(split(body, re.escape(self.separator), 2), parse_turn),
        )

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.start, self.separator, self.end, *self.reserved


def replay_events(events: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Replay an unordered event log and return the final state of each message.

    ``events`` has the columns ``conv_id``, ``turn``, ``message_id``, ``seq``, ``kind``, ``role`` and ``text``.
    The result drops ``seq`` and ``kind`` and adds ``part``.

    A message's events are applied in ``seq`` order. "message" and "edit" set its text, "regenerate" restarts it,
    "delta" appends to it, and "delete" removes it unless it is set again. Its role is the last non-null one.
    The log is partitioned by conversation, and long conversations are split into parts of ``turns_per_part`` turns,
    so that no conversation has to fit in a single task.

    Null text and a role that is never set become empty strings. Duplicate events are applied once. Ties on ``seq``
    are ordered with deltas last, then by kind and text; a null ``seq`` sorts first. Unknown event kinds and extra
    columns are ignored. Null ids and turns are grouped like any other value.
    """
    message_key = ["conv_id", "part", "turn", "message_id"]
    part = expr(f"turn div {turns_per_part}").alias("part")
    text = coalesce("text", lit("")).alias("text")
    event = struct(
        "seq", (col("kind") == "delta").alias("appends"), "kind", text, "role"
    ).alias("event")
    valid_df = events.where(col("kind").isin("delta", *SUPERSEDING_EVENT_KINDS))
    partitioned_df = valid_df.select(
        "conv_id", part, "turn", "message_id", event
    ).repartition("conv_id", "part")

    latest_first = Window.partitionBy(*message_key).orderBy(desc("event"))
    is_superseded = (
        count_if(~col("event.appends")).over(
            latest_first.rowsBetween(Window.unboundedPreceding, -1)
        )
        > 0
    )
    is_duplicate = lag("event").over(latest_first).eqNullSafe(col("event"))
    flagged_df = partitioned_df.withColumn(
        "standing", when(~is_superseded & ~is_duplicate, col("event"))
    )
    messages_df = flagged_df.groupBy(*message_key).agg(
        F.max(when(isnotnull("event.role"), struct("event.seq", "event.role")))[
            "role"
        ].alias("role"),
        sort_array(collect_list("standing")).alias("events"),
    )
    return messages_df.where("events[0].kind != 'delete'").select(
        *message_key,
        coalesce("role", lit("")).alias("role"),
        concat_ws("", "events.text").alias("text"),
    )


def render_conversations(
    messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
) -> DataFrame:
    """Render :func:`replay_events` output as ``formatted`` text and ``loss_spans`` per ``conv_id`` and ``part``.

    A conversation is the concatenation of its parts. Messages are ordered by turn, nulls last, and then by id. Each
    ``trained_role`` message, even an empty one, has one span with its ``start`` and ``length`` in code points. Empty
    input yields no rows. No extra shuffle is needed when this directly follows :func:`replay_events`.
    """
    header = concat(
        lit(template.start), template.escape(col("role")), lit(template.separator)
    )
    turns_df = messages.select(
        "conv_id",
        "part",
        "turn",
        "message_id",
        (col("role") == trained_role).alias("trained"),
        F.length(header).alias("header_chars"),
        concat(header, template.escape(col("text")), lit(template.end)).alias(
            "formatted"
        ),
    )
    turn_window = Window.partitionBy("conv_id", "part").orderBy("turn", "message_id")
    end_offset = F.sum(F.length("formatted")).over(
        turn_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    length = F.length("formatted") - col("header_chars") - len(template.end)
    span = struct(
        (col("end") - len(template.end) - length).alias("start"),
        length.cast("long").alias("length"),
    )
    grouped_turns = turns_df.withColumn("end", end_offset).groupBy("conv_id", "part")
    return grouped_turns.agg(
        concat_ws(
            "", sort_array(collect_list(struct("end", "formatted")))["formatted"]
        ).alias("formatted"),
        sort_array(collect_list(when(col("trained"), span))).alias("loss_spans"),
    )


def extract_loss_texts(
    formatted: Column, loss_spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Return the unescaped text of each loss span, in order."""
    return transform(
        loss_spans,
        lambda span: template.unescape(
            formatted.substr(span["start"] + 1, span["length"])
        ),
    )


def digest_transcripts(
    rendered: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Materialize rendered parts and compute audit counts and hashes per conversation. Ids must be integers or null.

    ``turns_sha256`` covers each turn's role, newline, text and newline, and ``loss_sha256`` all text in loss spans.
    Single-part conversations are hashed without repartitioning. Hashing is sequential, so the parts of a multi-part
    conversation are sorted and streamed through the hash one at a time.
    """
    # Wrap the id in a struct to make the join key null-safe.
    stored_df = materialize(rendered, "transcripts", compression="zstd").withColumn(
        "key", struct("conv_id")
    )
    multipart_keys, has_multipart = materialize_lookup_table(
        stored_df.groupBy("key").count().where("count > 1"), "long-conversations"
    )
    if not has_multipart:
        return _digest_single_part(_parse_rendered(stored_df, template))
    single_part_df, multipart_df = (
        _parse_rendered(
            skew_safe_join(stored_df, multipart_keys, ["key"], how), template
        )
        for how in ("left_anti", "left_semi")
    )
    sorted_df = multipart_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", asc_nulls_last("part")
    )
    multipart_digests_df = sorted_df.mapInArrow(
        _digest_batches, from_arrow_schema(pa.schema(_DIGEST_FIELDS))
    )
    return _digest_single_part(single_part_df).unionByName(multipart_digests_df)


def _parse_rendered(rendered: DataFrame, template: ChatTemplate) -> DataFrame:
    turns = transform(
        "turns", lambda turn: concat_ws("\n", turn["role"], turn["text"], lit(""))
    )
    return rendered.withColumn("turns", template.parse(col("formatted"))).select(
        "conv_id",
        "part",
        size("turns").cast("long").alias("n_turns"),
        concat_ws("", turns).alias("turns"),
        concat_ws(
            "", extract_loss_texts(col("formatted"), col("loss_spans"), template)
        ).alias("loss"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def _digest_single_part(conversations: DataFrame) -> DataFrame:
    return conversations.selectExpr(
        "bigint(conv_id) AS conv_id",
        "n_turns",
        "sha2(turns, 256) AS turns_sha256",
        "bigint(length(loss)) AS loss_chars",
        "sha2(loss, 256) AS loss_sha256",
        "formatted_chars",
    )


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = (
        part
        for batch in batches
        for offset in range(0, len(batch), 64)
        for part in batch.slice(offset, 64).to_pylist()
    )
    digests = (
        _digest_conversation(conv_id, conv_parts)
        for conv_id, conv_parts in groupby(parts, lambda part: part["conv_id"])
    )
    while rows := list(islice(digests, 4096)):
        yield pa.record_batch(
            list(map(list, zip(*rows))), schema=pa.schema(_DIGEST_FIELDS)
        )


def _digest_conversation(conv_id: int | None, parts: Iterator[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        turns_hash.update(part["turns"].encode())
        loss_hash.update(part["loss"].encode())
        n_turns += part["n_turns"]
        loss_chars += len(part["loss"])
        formatted_chars += part["formatted_chars"]
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
