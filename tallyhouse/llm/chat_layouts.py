"""Normalize chat records with different layouts into canonical turns by schema fingerprinting.

Records are variants, so one table can mix prompts, instructions and message lists. A record's
fingerprint is the hash of its nested field paths, ignoring paths that no layout references. The
fingerprint selects a declarative layout that maps fields to roles and texts. Normalization uses
only built-in Spark expressions, evaluated row by row without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.rows import pack_row, empty_if_null, unpack_row


@dataclass(frozen=True)
class FixedRoleTurn:
    """A single turn with a fixed ``role``, whose non-empty ``fields`` are joined by blank lines.

    An ``optional`` turn is omitted if its text is empty.
    """

    role: str
    fields: tuple[str, ...]
    optional: bool = False

    @property
    def paths(self) -> tuple[str, ...]:
        return self.fields

    def turns(self, record: Column) -> Column:
        text = F.concat_ws(
            "\n\n",
            *(F.nullif(_get_variant_string(record, p), F.lit("")) for p in self.fields),
        )
        turns = F.array(_make_turn(F.lit(self.role), text))
        return (
            F.filter(turns, lambda turn: turn["text"] != "") if self.optional else turns
        )


@dataclass(frozen=True)
class MessageTurns:
    """One turn per message in the array at ``within``, or per record if ``within`` is None.

    ``role`` and ``text`` are paths relative to a message, and ``aliases`` maps source roles to
    canonical ones. A text path such as ``content[].text`` concatenates an array of content parts.
    """

    within: str | None
    role: str
    text: str
    aliases: Mapping[str, str] = field(default_factory=dict)

    @property
    def paths(self) -> tuple[str, ...]:
        prefix = f"{self.within}[]." if self.within else ""
        return prefix + self.role, prefix + self.text

    def turns(self, record: Column) -> Column:
        messages = (
            _get_variant_array(record, self.within) if self.within else F.array(record)
        )
        return F.transform(
            messages,
            lambda message: _make_turn(
                self._role_of(message), _get_variant_string(message, self.text)
            ),
        )

    def _role_of(self, message: Column) -> Column:
        role = _get_variant_string(message, self.role)
        return F.coalesce(
            *(
                F.when(role == alias, canonical)
                for alias, canonical in self.aliases.items()
            ),
            role,
        )


@dataclass(frozen=True)
class ChatLayout:
    """A chat record layout: its ordered ``parts`` and the ``optional`` paths a record may omit."""

    name: str
    parts: tuple[FixedRoleTurn | MessageTurns, ...]
    optional: tuple[str, ...] = ()

    @property
    def paths(self) -> frozenset[str]:
        return frozenset(chain.from_iterable(part.paths for part in self.parts))

    def shapes(self) -> Iterator[frozenset[str]]:
        """Yield every set of field paths that matches this layout."""
        for num_omitted in range(len(self.optional) + 1):
            yield from (
                self.paths.difference(omitted)
                for omitted in combinations(self.optional, num_omitted)
            )


_SYSTEM_TURN = FixedRoleTurn("system", ("system",), optional=True)

LAYOUTS = (
    ChatLayout("turn", (MessageTurns(None, "role", "text"),)),
    ChatLayout(
        "messages",
        (_SYSTEM_TURN, MessageTurns("messages", "role", "content")),
        ("system",),
    ),
    ChatLayout(
        "message_parts",
        (_SYSTEM_TURN, MessageTurns("messages", "role", "content[].text")),
        ("system",),
    ),
    ChatLayout(
        "speakers",
        (
            _SYSTEM_TURN,
            MessageTurns(
                "conversations", "from", "value", {"human": "user", "gpt": "assistant"}
            ),
        ),
        ("system",),
    ),
    ChatLayout(
        "instruction",
        (
            _SYSTEM_TURN,
            FixedRoleTurn("user", ("instruction", "input")),
            FixedRoleTurn("assistant", ("output",)),
        ),
        ("system", "input"),
    ),
    ChatLayout(
        "prompt",
        (
            _SYSTEM_TURN,
            FixedRoleTurn("user", ("prompt",)),
            FixedRoleTurn("assistant", ("completion",)),
        ),
        ("system",),
    ),
    ChatLayout(
        "question",
        (
            FixedRoleTurn("user", ("context", "question")),
            FixedRoleTurn("assistant", ("answer",)),
        ),
        ("context",),
    ),
)


def with_turns(
    df: DataFrame, record: Column, layouts: Sequence[ChatLayout] = LAYOUTS
) -> DataFrame:
    """Add ``fingerprint``, ``layout`` and ``turns`` (an array of ``role``/``text`` structs).

    ``record`` is a variant, e.g. from ``try_parse_json`` or ``to_variant_object``. A null field
    counts as present and is read as an empty string. Null or unmatched records are kept, with null
    ``layout`` and ``turns``. Existing columns with any of the three names are overwritten.
    """
    layout_by_paths: dict[frozenset[str], str] = {}
    for layout in layouts:
        for paths in layout.shapes():
            if layout_by_paths.setdefault(paths, layout.name) != layout.name:
                raise ValueError(
                    f"{layout_by_paths[paths]} and {layout.name} both claim {sorted(paths)}."
                )
    known_paths = sorted(frozenset().union(*layout_by_paths))
    max_depth = max(path.count(".") + path.count("[]") + 1 for path in known_paths)
    layout_by_fingerprint = F.create_map(
        *chain.from_iterable(
            (_hash_paths(F.lit(sorted(paths))), F.lit(name))
            for paths, name in layout_by_paths.items()
        )
    )
    turn_exprs = (
        F.when(
            F.col("layout") == layout.name,
            F.concat(*(p.turns(F.col("record")) for p in layout.parts)),
        )
        for layout in layouts
    )
    packed_df = (
        pack_row(df, record=record)
        .withColumn(
            "fingerprint",
            _hash_paths(
                F.array_intersect(F.lit(known_paths), field_paths("record", max_depth))
            ),
        )
        .withColumn(
            "layout", F.try_element_at(layout_by_fingerprint, F.col("fingerprint"))
        )
        .withColumn("turns", F.coalesce(*turn_exprs))
    )
    return unpack_row(packed_df, "fingerprint", "layout", "turns")


def count_unmapped_schemas(
    df: DataFrame, record: Column, layouts: Sequence[ChatLayout] = LAYOUTS
) -> DataFrame:
    """Count records that match no layout, grouped by field ``paths``, to identify missing layouts."""
    mapped_df = with_turns(df.select(record.alias("record")), F.col("record"), layouts)
    unmapped_df = mapped_df.filter(F.col("layout").isNull()).select(
        field_paths("record").alias("paths")
    )
    return unmapped_df.groupBy("paths").agg(F.count("*").alias("records"))


def field_paths(record: str | Column, max_depth: int = 6) -> Column:
    """Return a variant's sorted leaf paths, such as ``messages[].role``, up to ``max_depth``."""

    def make_node(path: Column, value: Column) -> Column:
        return F.struct(path.alias("path"), value.alias("value"))

    def expand_node(parent: Column) -> Column:
        fields = F.map_entries(
            F.try_variant_get(parent["value"], "$", "map<string, variant>")
        )
        items = F.try_variant_get(parent["value"], "$", "array<variant>")
        return F.coalesce(
            F.transform(
                fields,
                lambda f: make_node(
                    F.concat_ws(".", parent["path"], f["key"]), f["value"]
                ),
            ),
            F.transform(
                items,
                lambda item: make_node(F.concat(parent["path"], F.lit("[]")), item),
            ),
            F.array(parent),
        )

    root = F.array(F.struct(F.lit(None), record)).cast(
        "array<struct<path: string, value: variant>>"
    )
    levels = F.sequence(F.lit(1), F.lit(max_depth))
    leaves = F.aggregate(
        levels, root, lambda nodes, _: F.flatten(F.transform(nodes, expand_node))
    )
    return F.sort_array(F.array_distinct(F.array_compact(leaves["path"])))


def _hash_paths(paths: Column) -> Column:
    return F.xxhash64(F.array_join(F.sort_array(paths), "\n"))


def _make_turn(role: Column, text: Column) -> Column:
    return F.struct(
        empty_if_null(role).alias("role"), empty_if_null(text).alias("text")
    )


def _get_variant_array(value: Column, path: str) -> Column:
    return F.try_variant_get(value, f"$.{path}", "array<variant>")


def _get_variant_string(value: Column, path: str) -> Column:
    array_path, separator, element_path = path.partition("[].")
    if separator:
        return F.array_join(
            F.transform(
                _get_variant_array(value, array_path),
                lambda x: _get_variant_string(x, element_path),
            ),
            "",
        )
    return F.try_variant_get(value, f"$.{path}", "string")
