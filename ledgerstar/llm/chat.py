"""Format conversations for fine-tuning with any chat template and compute their loss masks."""

import hashlib
from collections.abc import Collection, Iterator
from itertools import groupby, islice

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lit,
    octet_length,
    sort_array,
    spark_partition_id,
    struct,
    transform,
)

from ledgerstar.llm.batches import SLICE_BYTES, Columns, split_by_weight, map_batches
from ledgerstar.llm.chat_templates import (
    TAGGED_TEMPLATE,
    ChatTemplate,
    Turn,
    locate_turns,
    parse_tagged_turns,
)
from ledgerstar.llm.frames import prepare_join_side, text_or_empty
from ledgerstar.operators.ordering import with_group_row_number

TURNS_PER_PART = 64
LOSS_ROLES = ("assistant",)

_FORMATTED_SCHEMA = (
    "conv_id bigint, part bigint, formatted string, rewrites_history boolean, "
    "turns array<struct<role: string, start: int, end: int, text_start: int, text_end: int>>"
)
_DIGEST_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint, rewrites_history boolean"
)


def _render_parts(parts_df: DataFrame, template: ChatTemplate) -> DataFrame:
    def format_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for start, end in split_by_weight(batch["size"].to_numpy(), SLICE_BYTES):
                batch_slice = batch.slice(start, end - start)
                texts, spans, rewrites_history = zip(
                    *map(format_part, batch_slice["turns"].to_pylist())
                )
                key_columns = {
                    "conv_id": batch_slice["conv_id"],
                    "part": batch_slice["part"],
                }
                yield {
                    **key_columns,
                    "formatted": texts,
                    "turns": spans,
                    "rewrites_history": rewrites_history,
                }

    def format_part(turns: list[dict]) -> tuple[str, list[tuple], bool]:
        escaped_turns = [
            Turn(template.escape(turn["role"]), template.escape(turn["text"]))
            for turn in turns
        ]
        formatted_text, spans, rewrites_history = locate_turns(template, escaped_turns)
        return (
            formatted_text,
            [(turn["role"], *span) for turn, span in zip(turns, spans)],
            rewrites_history,
        )

    grouped_df = parts_df.groupBy("conversation.conv_id", "part").agg(
        sort_array(collect_list(struct("unnumbered", "turn", "role", "text"))).alias(
            "turns"
        ),
        F.sum(octet_length("text")).alias("size"),
    )
    return map_batches(grouped_df, format_batches, _FORMATTED_SCHEMA)


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = TAGGED_TEMPLATE,
    loss_roles: Collection[str] = LOSS_ROLES,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text``, reversibly escaping control strings.

    Returns ``conv_id``, ``part``, ``formatted``, the ``turns`` spans and ``rewrites_history`` flag from
    ``locate_turns``, and ``loss_mask``: the text spans of turns in ``loss_roles``. Each conversation produces
    one row with ``whole`` set to true, unless it exceeds ``turns_per_part`` turns. Longer conversations are
    split at turn boundaries into 0-indexed parts, each formatted independently and possibly in a different task.

    A null role or text is treated as empty. Rows are ordered by turn (nulls last), then by role and text;
    duplicates are preserved. Rows with a null ``conv_id`` form one conversation. Other columns are ignored.
    """
    normalized_df = turns_df.select(
        struct(col("conv_id").cast("bigint").alias("conv_id")).alias("conversation"),
        col("turn").isNull().alias("unnumbered"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    long_conversations_df = prepare_join_side(
        normalized_df.groupBy("conversation")
        .count()
        .filter(col("count") > turns_per_part)
        .drop("count")
    )
    single_part_df = normalized_df.join(
        long_conversations_df, "conversation", "left_anti"
    ).withColumn("part", lit(0))
    formatted_df = _render_parts(single_part_df, template).withColumn(
        "whole", lit(True)
    )
    if not long_conversations_df.isEmpty():
        # Duplicate rows are interchangeable; the last sort key only lets Spark split them across partitions.
        multipart_df = normalized_df.join(
            long_conversations_df, "conversation", "left_semi"
        ).withColumn("source", spark_partition_id())
        numbered_df = with_group_row_number(
            multipart_df,
            ["conversation"],
            ["unnumbered", "turn", "role", "text", "source"],
            "place",
        )
        parts_df = numbered_df.withColumn(
            "part", expr(f"(place - 1) DIV {turns_per_part}")
        )
        formatted_df = formatted_df.union(
            _render_parts(parts_df, template).withColumn("whole", lit(False))
        )
    loss_turns = F.filter(
        "turns",
        lambda turn: turn["role"].isin(*loss_roles) & turn["text_start"].isNotNull(),
    )
    loss_mask = transform(
        loss_turns,
        lambda turn: struct(
            turn["text_start"].alias("start"), turn["text_end"].alias("end")
        ),
    )
    return formatted_df.withColumn("loss_mask", loss_mask)


def _digest_conversation(conv_id: int | None, parts: Iterator[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = {
        "n_turns": 0,
        "loss_chars": 0,
        "formatted_chars": 0,
        "rewrites_history": False,
    }
    for part in parts:
        formatted_text = part["formatted"]
        turns = parse_tagged_turns(formatted_text)
        loss_text = "".join(
            TAGGED_TEMPLATE.unescape(formatted_text[span["start"] : span["end"]])
            for span in part["loss_mask"]
        )
        turns_hash.update("".join(f"{role}\n{text}\n" for role, text in turns).encode())
        loss_hash.update(loss_text.encode())
        totals["n_turns"] += len(turns)
        totals["loss_chars"] += len(loss_text)
        totals["formatted_chars"] += len(formatted_text)
        totals["rewrites_history"] |= part["rewrites_history"]
    return {
        "conv_id": conv_id,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
        **totals,
    }


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    parts = (
        part
        for batch in batches
        for start, end in split_by_weight(
            pc.binary_length(batch["formatted"]).to_numpy(), SLICE_BYTES
        )
        for part in batch.slice(start, end - start).to_pylist()
    )
    digests = (
        _digest_conversation(conv_id, conv_parts)
        for conv_id, conv_parts in groupby(parts, key=lambda part: part["conv_id"])
    )
    while rows := list(islice(digests, 1000)):
        yield {name: [row[name] for row in rows] for name in rows[0]}


def compute_conversation_digests(formatted_df: DataFrame) -> DataFrame:
    """Compute digests of ``TAGGED_TEMPLATE`` conversations from their text and loss mask, as a round-trip check.

    Returns one row per conversation with ``n_turns``, ``turns_sha256`` (over each turn's role and text, both
    newline-terminated), ``loss_chars`` and ``loss_sha256`` (over the unescaped text in the loss mask), and
    ``formatted_chars``. Hashing is order-dependent, so the parts of a split conversation are streamed
    sequentially through a single task.
    """
    parts_df = formatted_df.select(
        "conv_id", "part", "whole", "formatted", "loss_mask", "rewrites_history"
    )
    sorted_parts_df = (
        parts_df.filter("NOT whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return map_batches(parts_df.filter("whole"), _digest_batches, _DIGEST_SCHEMA).union(
        map_batches(sorted_parts_df, _digest_batches, _DIGEST_SCHEMA)
    )
