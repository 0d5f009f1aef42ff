"""Normalize chat records with different layouts into canonical turns, detecting the layout by schema fingerprint.

A field path identifies a nested value in a record, such as ``messages[].role``. A record's fingerprint is the
hash of its sorted paths, excluding those that no layout declares. Each layout registers a fingerprint for its
required paths combined with every subset of its optional paths, so a single map lookup selects a record's mapping.
All logic uses row-level built-in expressions, so there is no shuffle and no Python runs on executors.
"""

import hashlib
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridstar.llm.frames import null_to_empty


@dataclass(frozen=True)
class TurnSpec:
    """Builds one fixed-role turn by joining the non-empty ``fields`` with a blank line, or no turn if all are null."""

    role: str
    fields: Sequence[str]

    def read(self, record: Column) -> Column:
        values = F.array_compact(
            F.array(*(_get_variant_string(record, path) for path in self.fields))
        )
        turn = _turn(F.lit(self.role), F.array_join(F.array_remove(values, ""), "\n\n"))
        return F.when(F.size(values) > 0, F.array(turn))


@dataclass(frozen=True)
class MessagesSpec:
    """Builds one turn per object in the array at ``path``, or a single turn from the record if there is no path.

    The text may be a list of parts, whose ``text`` fields are concatenated. ``roles`` maps source role names to
    canonical ones.
    """

    path: str | None
    role: str
    text: str
    roles: Mapping[str, str] = field(default_factory=dict)

    def read(self, record: Column) -> Column:
        return F.transform(
            _get_variant_array(record, self.path) if self.path else F.array(record),
            lambda msg: self._turn(msg),
        )

    def _turn(self, message: Column) -> Column:
        role = _get_variant_string(message, self.role)
        joined_parts = F.array_join(
            F.transform(
                _get_variant_array(message, self.text),
                lambda part: _get_variant_string(part, "text"),
            ),
            "",
        )
        mapped_role = (
            F.coalesce(_map_lookup(self.roles, role), role) if self.roles else role
        )
        return _turn(
            mapped_role,
            F.coalesce(joined_parts, _get_variant_string(message, self.text)),
        )


@dataclass(frozen=True)
class ChatLayout:
    """A chat record format: the field paths that identify it and the specs that extract its turns."""

    name: str
    required: Sequence[str]
    optional: Sequence[str]
    turns: Sequence[TurnSpec | MessagesSpec]

    def fingerprints(self) -> Iterator[str]:
        for size in range(len(self.optional) + 1):
            for subset in combinations(self.optional, size):
                yield hashlib.sha256(
                    "\n".join(sorted({*self.required, *subset})).encode()
                ).hexdigest()

    def read(self, record: Column) -> Column:
        return F.flatten(
            F.array_compact(F.array(*(spec.read(record) for spec in self.turns)))
        )


_SYSTEM_TURN = TurnSpec("system", ["system"])


def _build_single_turn_layout(
    prompt_field: str, response_field: str, *context_fields: str
) -> ChatLayout:
    turns = [
        _SYSTEM_TURN,
        TurnSpec("user", [prompt_field, *context_fields]),
        TurnSpec("assistant", [response_field]),
    ]
    return ChatLayout(
        f"{prompt_field}_{response_field}",
        [prompt_field, response_field],
        ["system", *context_fields],
        turns,
    )


LAYOUTS = (
    ChatLayout("turn", ["role", "text"], [], [MessagesSpec(None, "role", "text")]),
    ChatLayout(
        "messages",
        ["messages[].role"],
        ["messages[].content", "messages[].content[].text", "system", "prompt"],
        [_SYSTEM_TURN, MessagesSpec("messages", "role", "content")],
    ),
    ChatLayout(
        "speakers",
        ["conversations[].from", "conversations[].value"],
        ["system"],
        [
            _SYSTEM_TURN,
            MessagesSpec(
                "conversations", "from", "value", {"human": "user", "gpt": "assistant"}
            ),
        ],
    ),
    _build_single_turn_layout("prompt", "completion"),
    _build_single_turn_layout("prompt", "response"),
    _build_single_turn_layout("instruction", "output", "input"),
    _build_single_turn_layout("instruction", "response", "context"),
    _build_single_turn_layout("question", "answer", "context"),
)


def normalize_turns(
    records_df: DataFrame, layouts: Sequence[ChatLayout] = LAYOUTS
) -> DataFrame:
    """Add ``fingerprint``, ``layout`` and ``turns`` (role and text) columns derived from the ``record`` column.

    A record is a variant, a struct or a JSON string; Spark limits string values in JSON to 20 million characters.
    Rows whose record is null, unparseable or matches no layout are kept, with null layout and turns. A message's
    null role or text becomes an empty string. Other columns are preserved unless they share an added column's name.
    """
    parsers = {"string": F.try_parse_json, "variant": F.col}
    parsed = parsers.get(dict(records_df.dtypes)["record"], F.to_variant_object)(
        "record"
    )
    declared_paths = sorted(
        {path for layout in layouts for path in chain(layout.required, layout.optional)}
    )
    max_depth = max(1 + path.count(".") + path.count("[]") for path in declared_paths)
    matched_paths = F.array_sort(
        F.array_intersect(
            _extract_field_paths(F.col("parsed"), max_depth), F.lit(declared_paths)
        )
    )
    turn_exprs = [
        F.when(F.col("layout") == layout.name, layout.read(F.col("parsed")))
        for layout in layouts
    ]
    return (
        records_df.drop("fingerprint", "layout", "turns")
        .select(F.struct("*").alias("row"), parsed.alias("parsed"))
        .withColumn("fingerprint", F.sha2(F.array_join(matched_paths, "\n"), 256))
        .withColumn(
            "layout",
            _map_lookup(_map_fingerprints_to_layouts(layouts), F.col("fingerprint")),
        )
        .select(
            "row.*", "fingerprint", "layout", F.coalesce(*turn_exprs).alias("turns")
        )
    )


def _map_fingerprints_to_layouts(layouts: Sequence[ChatLayout]) -> dict[str, str]:
    layout_names: dict[str, str] = {}
    for layout in layouts:
        for fingerprint in layout.fingerprints():
            if layout_names.setdefault(fingerprint, layout.name) != layout.name:
                raise ValueError(
                    f"the layouts {layout_names[fingerprint]} and {layout.name} claim the same paths"
                )
    return layout_names


def _extract_field_paths(record: Column, max_depth: int) -> Column:
    """Return the paths of a record's leaf fields, treating values at ``max_depth`` as leaves."""

    def make_node(path: Column, value: Column) -> Column:
        return F.struct(path.alias("path"), value.alias("value"))

    def expand_node(parent: Column) -> Column:
        fields = F.map_entries(parent.value.try_cast("map<string, variant>"))
        elements = parent.value.try_cast("array<variant>")
        return F.coalesce(
            F.transform(
                fields,
                lambda entry: make_node(
                    F.concat_ws(".", parent.path, entry.key), entry.value
                ),
            ),
            F.transform(
                elements,
                lambda element: make_node(F.concat(parent.path, F.lit("[]")), element),
            ),
            F.array(parent),
        )

    root_fields = F.map_entries(record.try_cast("map<string, variant>"))
    nodes = F.transform(root_fields, lambda entry: make_node(entry.key, entry.value))
    for _ in range(max_depth - 1):
        nodes = F.flatten(F.transform(nodes, expand_node))
    return nodes.path


def _get_variant_string(value: Column, path: str) -> Column:
    return F.try_variant_get(value, f"$.{path}", "string")


def _get_variant_array(value: Column, path: str) -> Column:
    return F.try_variant_get(value, f"$.{path}", "array<variant>")


def _turn(role: Column, text: Column) -> Column:
    return F.struct(
        null_to_empty(role).alias("role"), null_to_empty(text).alias("text")
    )


def _map_lookup(mapping: Mapping[str, str], key: Column) -> Column:
    return F.try_element_at(F.create_map(*map(F.lit, chain(*mapping.items()))), key)
