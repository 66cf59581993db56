"""Render canonical chat turns as training text with a loss mask, and parse the result."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.slices import with_preceding_sum
from tallyhouse.session import materialize

_ESCAPE = "\\"
_MARKER_PATTERN = re.compile(r"<[^<>\\\n]+>")
_CHUNK_CHARS = 1024


@dataclass(frozen=True)
class ChatTemplate:
    r"""Template that renders each turn as ``{opening}{role}\n{text}{closing}\n``.

    In roles and texts, a backslash is escaped as ``\0``, ``opening`` as ``\1`` and ``closing`` as
    ``\2``. In roles, a newline is also escaped as ``\3``. This prevents content from injecting a
    turn and makes rendering reversible.
    """

    opening: str = "<turn>"
    closing: str = "</turn>"
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        markers = {self.opening, self.closing}
        if len(markers) < 2 or not all(map(_MARKER_PATTERN.fullmatch, markers)):
            raise ValueError(
                "The markers must be two different tags in angle brackets."
            )

    def render(self, turns: Column) -> Column:
        """Render ``turns`` as a struct of the ``formatted`` text and its ``loss_mask``.

        The mask has one character per code point: 1 for the text of a trained role, otherwise 0.
        """

        def render_turn(turn: Column) -> Column:
            role = _escape(turn["role"], self._role_controls)
            return F.struct(
                F.concat(F.lit(self.opening), role, F.lit("\n")).alias("head"),
                _escape(turn["text"], self._text_controls).alias("body"),
                F.when(turn["role"].isin(*self.trained_roles), "1")
                .otherwise("0")
                .alias("loss"),
            )

        def build_mask(part: Column) -> Column:
            header_mask = F.repeat(F.lit("0"), F.length(part["head"]))
            return F.concat(
                header_mask,
                F.repeat(part["loss"], F.length(part["body"])),
                F.lit("0" * len(suffix)),
            )

        parts = F.transform(turns, render_turn)
        suffix = f"{self.closing}\n"
        texts = F.transform(
            parts, lambda part: F.concat(part["head"], part["body"], F.lit(suffix))
        )
        return F.struct(
            F.array_join(texts, "").alias("formatted"),
            F.array_join(F.transform(parts, build_mask), "").alias("loss_mask"),
        )

    def parse(self, formatted: str | Column = "formatted") -> Column:
        """Parse ``formatted`` text back into an array of turns."""

        def parse_turn(turn: Column) -> Column:
            role_and_text = F.split(
                F.substr(turn, F.lit(len(self.opening) + 1)), "\n", 2
            )
            return F.struct(
                _unescape(role_and_text[0], self._role_controls).alias("role"),
                _unescape(role_and_text[1], self._text_controls).alias("text"),
            )

        turns = F.split(formatted, rf"\Q{self.closing}\E\n")
        return F.transform(F.array_remove(turns, ""), parse_turn)

    def loss_text(
        self, formatted: str = "formatted", loss_mask: str = "loss_mask"
    ) -> Column:
        """Return the text where the loss mask is 1, unescaped and joined without a separator."""
        loss_chunks = F.zip_with(
            _split_into_chunks(formatted),
            _split_into_chunks(loss_mask),
            _extract_masked_text,
        )
        return _unescape(F.array_join(loss_chunks, ""), self._text_controls)

    @property
    def _text_controls(self) -> tuple[str, ...]:
        return _ESCAPE, self.opening, self.closing

    @property
    def _role_controls(self) -> tuple[str, ...]:
        return *self._text_controls, "\n"


def format_conversations(
    records: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    key: str = "conv_id",
    order_col: str = "turn",
) -> DataFrame:
    """Render the records' ``turns`` into one ``formatted`` text and ``loss_mask`` per ``key``.

    Records are sorted by ``order_col``, nulls last, with ties broken by rendered text. Duplicate
    rows produce duplicate turns. Records with null turns add no text and are counted in
    ``unmapped_records``. Null keys form their own group. Other columns are ignored, and empty
    input produces an empty result.

    Records are rendered before the shuffle and concatenated after it. Each conversation becomes a
    single value, so it must fit in one task's memory. ``format_segments`` has no such limit.
    """
    return _concat_rendered_records(
        _render_records(records, template, key, order_col), key
    )


def format_segments(
    records: DataFrame,
    segment_chars: int = 2**20,
    template: ChatTemplate = ChatTemplate(),
    key: str = "conv_id",
    order_col: str = "turn",
) -> DataFrame:
    """Like ``format_conversations``, but split at record boundaries into rows of bounded size.

    A ``segment`` holds the records that start in the same ``segment_chars``-character range of a
    conversation. Segments are numbered from 0, with possible gaps after an oversized record, and
    concatenating them in order gives the full text and mask. A very long conversation is
    distributed across many tasks.
    """
    if segment_chars < 1:
        raise ValueError("A segment has at least one character.")
    rendered_df = materialize(
        _render_records(records, template, key, order_col)
    ).withColumns(
        {
            # Wrap the key in a struct to make joins on it null-safe.
            "conversation": F.struct("key"),
            "chars": F.greatest(F.length("piece.rendered.formatted"), F.lit(1)),
        }
    )
    offsets_df = with_preceding_sum(
        rendered_df, ["conversation"], "piece", "chars", "start"
    )
    segments_df = offsets_df.withColumn(
        "segment", F.expr(f"start div {segment_chars:d}")
    )
    return _concat_rendered_records(segments_df, key, "segment")


def compute_conversation_digests(
    conversations: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    key: str = "conv_id",
) -> DataFrame:
    """Parse formatted conversations, then count and hash their turns and loss text for auditing.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline.
    """
    parsed_df = conversations.select(
        key,
        template.parse().alias("turns"),
        template.loss_text().alias("trained"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    serialized_turns = F.transform(
        "turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    )
    return parsed_df.select(
        key,
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(serialized_turns, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _render_records(
    records: DataFrame, template: ChatTemplate, key: str, order_col: str
) -> DataFrame:
    """Return each record's ``key`` and a sortable ``piece`` struct holding its rendered turns."""
    return records.select(
        F.col(key).alias("key"),
        F.struct(
            F.col(order_col).isNull().alias("is_unordered"),
            F.col(order_col).alias("position"),
            template.render(F.col("turns")).alias("rendered"),
        ).alias("piece"),
    )


def _concat_rendered_records(
    rendered_df: DataFrame, key: str, *extra_group_cols: str
) -> DataFrame:
    sorted_records = F.sort_array(F.collect_list("piece"))["rendered"]
    grouped_df = rendered_df.groupBy("key", *extra_group_cols).agg(
        sorted_records.alias("rendered")
    )
    return grouped_df.select(
        F.col("key").alias(key),
        *extra_group_cols,
        F.array_join("rendered.formatted", "").alias("formatted"),
        F.array_join("rendered.loss_mask", "").alias("loss_mask"),
        F.size(F.filter("rendered.formatted", F.isnull))
        .cast("long")
        .alias("unmapped_records"),
    )


def _split_into_chunks(text: str) -> Column:
    """Split text into short fixed-size chunks, since Spark indexes strings by linear scan."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_CHUNK_CHARS}}}+"), 0)


def _extract_masked_text(text: Column, mask: Column) -> Column:
    """Extract the characters of ``text`` where ``mask`` is 1, one run of 1s at a time."""

    def append_run(acc: Column, run: Column) -> Column:
        end = acc["end"] + F.length(run)
        num_ones = F.length(F.substring_index(run, "0", -1))
        extracted = F.concat(acc["taken"], F.substr(text, end - num_ones + 1, num_ones))
        return F.struct(end.alias("end"), extracted.alias("taken"))

    initial = F.struct(F.lit(0).alias("end"), F.lit("").alias("taken"))
    return F.aggregate(
        F.regexp_extract_all(mask, F.lit("0*1*"), 0), initial, append_run
    )["taken"]


def _escape(text: Column, control_tokens: tuple[str, ...]) -> Column:
    for index, token in enumerate(control_tokens):
        text = F.replace(text, F.lit(token), F.lit(f"{_ESCAPE}{index}"))
    return text


def _unescape(text: Column, control_tokens: tuple[str, ...]) -> Column:
    for index, token in reversed(list(enumerate(control_tokens))):
        text = F.replace(text, F.lit(f"{_ESCAPE}{index}"), F.lit(token))
    return text
