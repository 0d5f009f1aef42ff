"""Render conversations as training texts with a loss mask and parse them back, using only built-in expressions."""

from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridstar.llm.chat_layouts import LAYOUTS, ChatLayout, normalize_turns
from gridstar.llm.frames import null_to_empty


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``opening``, role, ``separator``, text, ``closing`` and a newline.

    Roles and texts are escaped by inserting a backslash after each backslash and after the first character of each
    marker. This prevents message content from injecting a turn, and unescaping restores the original exactly.
    """

    opening: str = "<turn>"
    separator: str = "<text>"
    closing: str = "</turn>"

    def __post_init__(self) -> None:
        markers = astuple(self)
        first_chars = {marker[:1] for marker in markers}
        rest = set("".join(marker[1:] for marker in markers))
        prefix_conflict = sum(
            marker.startswith(prefix) for marker in markers for prefix in markers
        ) > len(markers)
        if (
            prefix_conflict
            or min(map(len, markers)) < 2
            or first_chars & rest
            or {"\\", "\n"} & first_chars
            or "\\" in rest
        ):
            raise ValueError(
                "markers need two characters or more and no backslash, and must be unable to overlap"
            )

    def escape(self, text: Column) -> Column:
        marker_patterns = (
            f"{_escape_regex(marker[0])}(?={_escape_regex(marker[1:])})"
            for marker in astuple(self)
        )
        return F.regexp_replace(text, "|".join([r"\\", *marker_patterns]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted text into an array of (role, text) structs, one per turn."""

        def parse_turn(body: Column) -> Column:
            role = F.substring_index(body, self.separator, 1)
            text = F.substring_index(
                F.substring_index(body, self.closing, 1), self.separator, -1
            )
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return F.transform(
            F.filter(
                F.split(formatted, _escape_regex(self.opening)), lambda _, i: i > 0
            ),
            parse_turn,
        )

    def masked_text(self, formatted: Column, loss_mask: Column) -> Column:
        """Return the text covered by the loss mask, concatenated and unescaped."""

        def extract_spans(data: Column) -> Column:
            return F.transform(
                loss_mask,
                lambda span: data.substr(
                    span.byte_start + 1, span.byte_end - span.byte_start
                ),
            )

        # Wrap the value in a single-element array so the cast to binary runs once rather than once per span.
        masked_spans = F.flatten(
            F.transform(F.array(formatted.cast("binary")), extract_spans)
        )
        return self.unescape(F.array_join(masked_spans.cast("array<string>"), ""))


def format_conversations(
    records_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    layouts: Sequence[ChatLayout] = LAYOUTS,
    trained_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Build one ``formatted`` text per ``conv_id`` from its ``record`` values, ordered by ``position``.

    A record may hold one turn or a whole conversation, in any of the ``layouts``. ``loss_mask`` lists the spans of
    text from the ``trained_roles`` as end-exclusive offsets, in both code points and UTF-8 bytes. ``n_unmatched``
    counts the records that match no layout; these contribute no turns.

    Null positions sort last. Ties on position are broken by the turns' roles and texts, and duplicate records are
    kept. Records with a null id form one conversation. Other columns are ignored. Turns are normalized map-side and
    shuffled once. Each conversation becomes a single value, so Spark's maximum value size applies to it.
    """
    record_window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("position"), "turns"
    )
    turns_df = (
        normalize_turns(records_df.select("conv_id", "position", "record"), layouts)
        .withColumn("number", F.row_number().over(record_window))
        .select(
            "conv_id",
            "number",
            "layout",
            F.posexplode_outer("turns").alias("place", "turn"),
        )
    )
    role = F.col("turn.role")
    text = F.col("turn.text")
    suffix = F.lit(template.closing + "\n")
    rendered_df = turns_df.withColumns(
        {
            "head": F.concat(
                F.lit(template.opening),
                template.escape(role),
                F.lit(template.separator),
            ),
            "body": template.escape(text),
        }
    ).withColumn("whole", F.concat("head", "body", suffix))

    running_window = (
        Window.partitionBy("conv_id")
        .orderBy("number", "place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    span_cols = []
    for prefix, length_fn in (("", F.length), ("byte_", F.octet_length)):
        end = F.sum(length_fn("whole")).over(running_window) - length_fn(suffix)
        span_cols += [
            (end - length_fn("body")).alias(f"{prefix}start"),
            end.alias(f"{prefix}end"),
        ]
    return (
        rendered_df.withColumn(
            "span", F.when(role.isin(*trained_roles), F.struct(*span_cols))
        )
        .groupBy("conv_id")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("number", "place", "whole", "span"))
            ).alias("parts"),
            F.count_if(F.isnull("layout")).alias("n_unmatched"),
        )
        .select(
            "conv_id",
            null_to_empty(F.array_join("parts.whole", "")).alias("formatted"),
            F.array_compact("parts.span").alias("loss_mask"),
            "n_unmatched",
        )
    )


def audit_conversations(
    conversations_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute counts and SHA-256 digests of the turns and masked text by re-parsing the formatted texts."""
    formatted = F.col("formatted")
    parsed_df = conversations_df.withColumns(
        {
            "turns": template.parse(formatted),
            "masked": template.masked_text(formatted, F.col("loss_mask")),
        }
    )
    serialized_turns = F.transform(
        "turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))
    )
    return parsed_df.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(serialized_turns, ""), 256).alias("turns_sha256"),
        F.length("masked").cast("long").alias("loss_chars"),
        F.sha2("masked", 256).alias("loss_sha256"),
        F.length(formatted).cast("long").alias("formatted_chars"),
        "formatted",
        "loss_mask",
        "n_unmatched",
    )


def _escape_regex(text: str) -> str:
    """Return a Java regex that matches ``text`` literally."""
    return rf"\Q{text}\E"
