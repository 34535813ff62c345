"""Reversible formatting of conversations as training text with a loss mask. Runs entirely in the JVM."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunemill.llm.expressions import let, or_empty

TURNS_PER_PART = 1024

_ESCAPE = "&"


@dataclass(frozen=True)
class ChatTemplate:
    """Formats each turn as ``turn_start``, the role, ``role_end``, the text and ``turn_end``.

    Texts and roles are escaped to prevent injection of these delimiters or the ``reserved`` special tokens:
    the first character of each token, and every ampersand, is replaced with a numeric character reference.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    reserved: tuple[str, ...] = (
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
        "<|endoftext|>",
    )
    trained_role: str = "assistant"

    def escape(self, text: Column) -> Column:
        """Escape special tokens and ampersands in ``text``."""
        for token, escaped in self._references():
            text = F.replace(text, F.lit(token), F.lit(escaped))
        return text

    def unescape(self, text: Column) -> Column:
        """Reverse :meth:`escape`."""
        for token, escaped in reversed(self._references()):
            text = F.replace(text, F.lit(escaped), F.lit(token))
        return text

    def render(self, turn: Column) -> Column:
        """Render a turn as a struct of ``head`` (role prefix), ``body`` (escaped text) and ``trained`` (loss flag)."""
        header = F.concat(
            F.lit(self.turn_start),
            self.escape(or_empty(turn["role"])),
            F.lit(self.role_end),
        )
        body = self.escape(or_empty(turn["text"]))
        return F.struct(
            header.alias("head"),
            body.alias("body"),
            (turn["role"] == self.trained_role).alias("trained"),
        )

    def read_turns(self, formatted: Column) -> Column:
        """Parse a formatted conversation into the ``role`` and ``text`` of each turn."""

        def parse_turn(fields: Column) -> Column:
            return F.struct(
                self.unescape(fields[0]).alias("role"),
                self.unescape(fields[1]).alias("text"),
            )

        turns = F.filter(
            F.split(formatted, re.escape(self.turn_start)), lambda turn: turn != ""
        )
        delimiter_pattern = f"{re.escape(self.role_end)}|{re.escape(self.turn_end)}"
        return F.transform(
            turns, lambda turn: let(F.split(turn, delimiter_pattern), parse_turn)
        )

    def read_loss(self, formatted: Column, spans: Column) -> Column:
        """Extract and unescape the text covered by each span of the loss mask."""

        def extract_spans(encoded: Column) -> Column:
            return F.transform(
                spans,
                lambda span: F.substring(encoded, span["start"] + 1, span["length"]),
            )

        return F.transform(
            let(formatted.cast("binary"), extract_spans),
            lambda text: self.unescape(text.cast("string")),
        )

    def _references(self) -> list[tuple[str, str]]:
        tokens = (
            _ESCAPE,
            self.turn_start,
            self.role_end,
            self.turn_end,
            *self.reserved,
        )
        return [(token, f"{_ESCAPE}#{ord(token[0])};{token[1:]}") for token in tokens]


def format_conversations(
    records_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int | None = TURNS_PER_PART,
) -> DataFrame:
    """Format canonical ``conv_id, turn, turns`` records as ``conv_id, part, formatted, loss_spans``.

    ``loss_spans`` holds the zero-based ``start`` and the ``length``, in UTF-8 bytes, of each training target.
    Conversations are split into parts spanning ``turns_per_part`` values of ``turn``, so a very long one cannot
    overload a single task. Concatenating the parts in order gives the full conversation. None disables splitting.

    Records are ordered by ``turn``, nulls last, with ties broken by role and text. Duplicates are preserved. Null roles
    and texts become empty strings, records without turns add no text, and records with a null ``conv_id`` form one
    conversation. Other columns are ignored, and empty input produces empty output.
    """
    part = (
        F.floor(F.col("turn") / turns_per_part)
        if turns_per_part
        else F.lit(0).cast("long")
    )
    # Omit a constant key: Spark folds it away in only some operators, causing an extra shuffle between them.
    partition_keys = ["conv_id", "part"] if turns_per_part else ["conv_id"]
    turn_window = Window.partitionBy(partition_keys).orderBy(
        F.col("turn").asc_nulls_last(), "turns"
    )
    cumulative_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    turn_texts = F.transform(
        "rendered",
        lambda turn: F.concat(turn["head"], turn["body"], F.lit(template.turn_end)),
    )
    segment_size = F.octet_length("segment")
    segments = F.sort_array(
        F.collect_list(
            F.struct("start", "segment", _loss_spans(template).alias("spans"))
        )
    )
    return (
        records_df.select("conv_id", part.alias("part"), "turn", "turns")
        .repartition(*partition_keys)
        .withColumn(
            "rendered", F.transform("turns", lambda turn: template.render(turn))
        )
        .withColumn("segment", or_empty(F.array_join(turn_texts, "")))
        .withColumn("start", F.sum(segment_size).over(cumulative_window) - segment_size)
        .groupBy("conv_id", "part")
        .agg(segments.alias("pieces"))
        .select(
            "conv_id",
            "part",
            F.array_join("pieces.segment", "").alias("formatted"),
            F.flatten(F.array_compact("pieces.spans")).alias("loss_spans"),
        )
    )


def _loss_spans(template: ChatTemplate) -> Column:
    """Compute the loss spans for a record's ``rendered`` turns, which begin at byte offset ``start``."""

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["at"] + F.octet_length(turn["head"])
        length = F.octet_length(turn["body"])
        extended_spans = F.array_append(
            acc["spans"], F.struct(start.alias("start"), length.alias("length"))
        )
        spans = F.when(turn["trained"], extended_spans).otherwise(acc["spans"])
        return F.struct(
            (start + length + len(template.turn_end.encode())).alias("at"),
            spans.alias("spans"),
        )

    empty_spans = F.array().cast("array<struct<start: int, length: int>>")
    initial = F.struct(
        F.col("start").cast("int").alias("at"), empty_spans.alias("spans")
    )
    return F.aggregate("rendered", initial, accumulate_spans)["spans"]
