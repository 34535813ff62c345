"""Normalise common JSON chat layouts to canonical turns. All expressions run in the JVM.

A record's schema fingerprint is a hash of its nested field paths. Each distinct fingerprint is matched once against
the declared layouts, and records are then joined to their layout on the fingerprint.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunemill.llm.expressions import let, or_empty
from tunemill.operators.joins import join_dimension
from tunemill.sources.workspace import Workspace


@dataclass(frozen=True)
class Fields:
    """Map the texts at ``paths``, joined by a blank line, to one ``role`` turn. Only the first path is required.

    Paths are dot-separated field names, with ``[]`` marking an array. An ``optional`` turn is dropped if it is empty.
    """

    role: str
    paths: Sequence[str]
    optional: bool = False

    @property
    def required(self) -> list[str]:
        """The field paths a record must contain to match this mapping."""
        return [] if self.optional else [self.paths[0]]

    def turns(self, record: Column) -> Column:
        """Extract an array of turns from a parsed record."""
        texts = F.filter(
            F.concat(*(_texts_at(record, path) for path in self.paths)),
            lambda text: text != "",
        )
        turns = F.array(_turn_struct(F.lit(self.role), F.array_join(texts, "\n\n")))
        return (
            F.filter(turns, lambda turn: turn["text"] != "") if self.optional else turns
        )


@dataclass(frozen=True)
class Messages:
    """Map each message at the path ``at`` to one turn. An empty path refers to the record itself.

    ``role`` and ``text`` are paths relative to a message. If the message has texts at ``parts``, they are joined by
    newlines and used instead of ``text``. ``aliases`` maps source role names to canonical ones.
    """

    at: str
    role: str
    text: str
    parts: str | None = None
    aliases: Mapping[str, str] = field(default_factory=dict)

    @property
    def required(self) -> list[str]:
        """The field paths a record must contain to match this mapping."""
        return [
            f"{self.at}.{path}".removeprefix(".") for path in (self.role, self.text)
        ]

    def turns(self, record: Column) -> Column:
        """Extract an array of turns from a parsed record."""
        return F.transform(
            _values_at(record, self.at),
            lambda message: _turn_struct(self._role(message), self._text(message)),
        )

    def _role(self, message: Column) -> Column:
        role = or_empty(F.get(_texts_at(message, self.role), 0))
        aliases = self.aliases.items()
        return let(
            role,
            lambda name: F.coalesce(
                *(F.when(name == old, new) for old, new in aliases), name
            ),
        )

    def _text(self, message: Column) -> Column:
        texts = _texts_at(message, self.text)
        if self.parts:
            texts = let(
                _texts_at(message, self.parts),
                lambda parts: F.when(F.size(parts) > 0, parts).otherwise(texts),
            )
        return F.array_join(texts, "\n")


Layouts = Mapping[str, Sequence[Fields | Messages]]

_SYSTEM = Fields("system", ["system", "system_prompt"], optional=True)
_ROLE_ALIASES = {
    "human": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
}

LAYOUTS: Layouts = {
    "messages": [
        _SYSTEM,
        Messages("messages[]", "role", "content", parts="content[].text"),
    ],
    "speakers": [
        _SYSTEM,
        Messages("conversations[]", "from", "value", aliases=_ROLE_ALIASES),
    ],
    "contents": [
        _SYSTEM,
        Messages("contents[]", "role", "parts[].text", aliases=_ROLE_ALIASES),
    ],
    "authored_message": [Messages("message", "author.role", "content.parts[]")],
    "instruction": [
        _SYSTEM,
        Fields("user", ["instruction", "input"]),
        Fields("assistant", ["output"]),
    ],
    "instruction_context": [
        _SYSTEM,
        Fields("user", ["instruction", "context"]),
        Fields("assistant", ["response"]),
    ],
    "prompt_completion": [
        _SYSTEM,
        Fields("user", ["prompt"]),
        Fields("assistant", ["completion"]),
    ],
    "prompt_response": [
        _SYSTEM,
        Fields("user", ["prompt"]),
        Fields("assistant", ["response"]),
    ],
    "question_answer": [
        _SYSTEM,
        Fields("user", ["question"]),
        Fields("assistant", ["answer"]),
    ],
    "message_row": [Messages("", "role", "content", parts="content[].text")],
    "turn_row": [Messages("", "role", "text")],
}


def schema_catalog(records: DataFrame, layouts: Layouts = LAYOUTS) -> DataFrame:
    """Return the ``fingerprint``, ``paths``, ``records`` count and ``layout`` of each JSON schema in ``record``.

    Each schema gets the first layout whose required paths are all present. A null layout marks a schema that still
    needs a mapping. Paths are traversed to the maximum depth that any layout requires.
    """
    schemas = (
        records.select(_field_paths(layouts).alias("paths"))
        .groupBy("paths")
        .agg(F.count("*").alias("records"))
    )
    layout_matches = (
        F.when(
            F.size(F.array_except(F.lit(_required_paths(mappings)), "paths")) == 0, name
        )
        for name, mappings in layouts.items()
    )
    return schemas.select(
        F.xxhash64("paths").alias("fingerprint"),
        "*",
        F.coalesce(*layout_matches).alias("layout"),
    )


def canonical_turns(records: DataFrame, layouts: Layouts = LAYOUTS) -> DataFrame:
    """Map ``conv_id, turn, record`` rows to ``conv_id, turn, layout, turns``. Each turn has a ``role`` and a ``text``.

    ``turn`` orders records within a conversation. Null roles and texts become empty strings, and other JSON values are
    cast to strings. Null, malformed or unrecognised records get a null layout and null turns. Rows are mapped
    independently, so duplicates and null ids are preserved. Other columns and fields are ignored. Empty input returns
    an empty DataFrame.
    """
    matched_schemas = (
        schema_catalog(records, layouts)
        .filter("layout IS NOT NULL")
        .select("fingerprint", "layout")
    )
    catalog = Workspace(records.sparkSession, "chat-schemas").materialize(
        matched_schemas
    )
    fingerprinted = records.select(
        "conv_id",
        "turn",
        "record",
        F.xxhash64(_field_paths(layouts)).alias("fingerprint"),
    )

    def extract_turns(record: Column) -> Column:
        cases = (
            (name, F.concat(*(mapping.turns(record) for mapping in mappings)))
            for name, mappings in layouts.items()
        )
        return F.coalesce(
            *(F.when(F.col("layout") == name, turns) for name, turns in cases)
        )

    turns = let(F.try_parse_json("record"), extract_turns).alias("turns")
    return join_dimension(fingerprinted, catalog, ["fingerprint"]).select(
        "conv_id", "turn", "layout", turns
    )


def _turn_struct(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))


def _required_paths(mappings: Sequence[Fields | Messages]) -> list[str]:
    return [
        path.removesuffix("[]") for mapping in mappings for path in mapping.required
    ]


def _field_paths(layouts: Layouts) -> Column:
    """Return the sorted, distinct field paths in ``record``. JSON embedded in string values is not parsed."""

    def get_object_paths(value: Column, prefix: Column, depth: int) -> Column:
        fields = F.map_entries(F.try_variant_get(value, "$", "map<string, variant>"))
        return F.flatten(
            F.transform(
                fields,
                lambda kv: get_value_paths(
                    kv["value"], F.concat(prefix, kv["key"]), depth
                ),
            )
        )

    def get_value_paths(value: Column, path: Column, depth: int) -> Column:
        if depth == 1:
            return F.array(path)

        def get_nested_paths(items: Column) -> Column:
            prefix = F.concat(path, F.when(items.isNull(), ".").otherwise("[]."))
            nested = F.transform(
                F.coalesce(items, F.array(value)),
                lambda item: get_object_paths(item, prefix, depth - 1),
            )
            return F.flatten(F.array_compact(nested))

        return F.concat(
            F.array(path),
            let(F.try_variant_get(value, "$", "array<variant>"), get_nested_paths),
        )

    max_depth = max(
        path.count(".") + 1
        for mappings in layouts.values()
        for path in _required_paths(mappings)
    )
    return F.sort_array(
        F.array_distinct(
            get_object_paths(F.try_parse_json("record"), F.lit(""), max_depth)
        )
    )


def _values_at(value: Column, path: str) -> Column:
    """Return all JSON values at ``path`` within ``value``, preserving their order."""
    if not path:
        return F.array(value)
    segment, _, rest = path.partition(".")
    selector = f"$['{segment.removesuffix('[]')}']"
    if not segment.endswith("[]"):
        return _values_at(F.try_variant_get(value, selector, "variant"), rest)
    items = F.coalesce(
        F.try_variant_get(value, selector, "array<variant>"),
        F.array().cast("array<variant>"),
    )
    return F.flatten(F.transform(items, lambda item: _values_at(item, rest)))


def _texts_at(value: Column, path: str) -> Column:
    return F.array_compact(
        F.transform(
            _values_at(value, path), lambda item: F.try_variant_get(item, "$", "string")
        )
    )
