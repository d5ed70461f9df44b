"""Convert chat logs to training texts, dropping conversations that are a prefix of another.

Services often log the full conversation after every turn, so a log contains many snapshots of which
only the last is worth training on. A rolling hash is computed after each turn, and an anti-join drops
any conversation whose final hash matches a proper prefix of another. Hashes are deduplicated first, so
a common opening does not become a hot key. Only hashes are sorted and compared; texts are joined back
for the remaining conversations.

The log has one row per turn: `conv_id`, `turn`, `role` and `text`. Turn numbers are used only for
ordering. Nulls sort last, and ties are broken by a digest of role and text. Null text is treated as
empty and a null role as `unknown`. Duplicate rows count once, rows with a null `conv_id` are dropped,
and empty input produces empty output.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    col,
    collect_set,
    concat,
    count,
    expr,
    length,
    lit,
    max_by,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from atalaya.llm.columns import array_cumsum
from atalaya.operators.ordered import OrderedGroups, SlicedWindowFunction, sum_before
from atalaya.session import stage

TURNS_PER_PART = 1000


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a turn as `start`, the role, a newline, the text, `end` and a newline."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    trained_role: str = "assistant"

    def header(self, turn: Column) -> Column:
        return concat(lit(self.start), self._defused(turn["role"]), lit("\n"))

    def render(self, turn: Column) -> Column:
        return concat(
            self.header(turn), self._defused(turn["text"]), lit(f"{self.end}\n")
        )

    def _defused(self, content: Column) -> Column:
        """Escape markers in `content` with a space after their first character to prevent turn injection."""
        patterns = (
            f"(?<={re.escape(marker[0])})(?={re.escape(marker[1:])})"
            for marker in (self.start, self.end)
        )
        has_marker = content.contains(self.start) | content.contains(self.end)
        return when(
            has_marker, regexp_replace(content, "|".join(patterns), " ")
        ).otherwise(content)


def format_chats(
    log_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Deduplicate and render conversations, dropping any that are a prefix of another.

    Returns `conv_id`, `part`, `n_turns`, `n_copies`, `text` and `trained_spans`. Of `n_copies` identical
    conversations, the one with the smallest id is kept. To bound row size, conversations longer than
    `turns_per_part` turns are split across rows with a zero-based `part`. Each span holds the `start`
    and exclusive `end`, in code points, of a trained turn's text and end marker.
    """
    turns_df = _prepare_turns(log_df)
    hashed_df = stage(_add_prefix_hashes(turns_df))
    positions_df = hashed_df.join(
        stage(_deduplicate_conversations(hashed_df)), "conv_id"
    ).select("conv_id", "key", "position", "n_copies")
    parts_df = (
        turns_df.join(positions_df, ["conv_id", "key"])
        .groupBy("conv_id", "n_copies", expr(f"position DIV {turns_per_part} AS part"))
        .agg(sort_array(collect_set(struct("position", "role", "text"))).alias("turns"))
        .withColumn("pieces", transform("turns", lambda turn: template.render(turn)))
    )

    def get_trained_span(turn: Column, end: Column) -> Column:
        start = end - length(template.render(turn)) + length(template.header(turn))
        return when(
            turn["role"] == template.trained_role,
            struct(start.alias("start"), (end - 1).alias("end")),
        )

    end_offsets = array_cumsum(transform("pieces", lambda piece: length(piece)))
    return parts_df.select(
        "conv_id",
        "part",
        size("turns").alias("n_turns"),
        "n_copies",
        array_join("pieces", "").alias("text"),
        array_compact(zip_with("turns", end_offsets, get_trained_span)).alias(
            "trained_spans"
        ),
    )


def _prepare_turns(log_df: DataFrame) -> DataFrame:
    """Handle nulls and add a `key` that identifies and orders each turn within its conversation."""
    turns_df = log_df.where("conv_id IS NOT NULL").selectExpr(
        "conv_id",
        "turn",
        "coalesce(role, 'unknown') AS role",
        "coalesce(text, '') AS text",
    )
    digest = "unhex(sha2(concat(length(role), ':', role, text), 256)) AS digest"
    return turns_df.selectExpr(
        "conv_id",
        f"struct(turn IS NULL AS unnumbered, turn, {digest}) AS key",
        "role",
        "text",
    )


def _exclusive_prefix_xor(value: str) -> SlicedWindowFunction:
    window_sql = "bit_xor({value}) OVER ({order} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return SlicedWindowFunction(
        value,
        f"bit_xor({value})",
        window_sql,
        "coalesce({own}, 0L) ^ coalesce({others}, 0L)",
    )


def _add_prefix_hashes(turns_df: DataFrame) -> DataFrame:
    """Compute each turn's `position` and the 128-bit conversation prefix hashes `before` and `after` it.

    A prefix hash is the XOR of the hashes of its (turn, position) pairs. It can be computed incrementally
    across turns, and across slices of a conversation too long for one task.
    """
    high = "xxhash64(1, position, key.digest)"
    low = "xxhash64(2, key.digest, position)"
    ordered = OrderedGroups.of(
        turns_df.select("conv_id", "key").distinct(), ["conv_id"], ["key"]
    )
    hashed = ordered.with_columns(position=sum_before("1")).with_columns(
        high=_exclusive_prefix_xor(high), low=_exclusive_prefix_xor(low)
    )
    return hashed.rows.selectExpr(
        "conv_id",
        "key",
        "position",
        "array(high, low) AS before",
        f"array(high ^ {high}, low ^ {low}) AS after",
    )


def _deduplicate_conversations(hashed_df: DataFrame) -> DataFrame:
    final_hashes_df = hashed_df.groupBy("conv_id").agg(
        max_by("after", "position").alias("hash")
    )
    distinct_df = final_hashes_df.groupBy("hash").agg(
        F.min("conv_id").alias("conv_id"), count("*").alias("n_copies")
    )
    prefix_hashes_df = (
        hashed_df.where("position > 0").select(col("before").alias("hash")).distinct()
    )
    return distinct_df.join(prefix_hashes_df, "hash", "left_anti").drop("hash")
