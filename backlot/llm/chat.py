"""Format multimodal conversations for training, using only DataFrame operations.

A turn is a list of content parts: text, image, audio or document. A visitor renders each part as text. An attachment
is rendered as a numbered placeholder and recorded with the number of tokens the model expands it to.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    flatten,
    format_string,
    greatest,
    isnull,
    lit,
    posexplode,
    regexp_replace,
    row_number,
    sha2,
    size,
    sort_array,
    split,
    split_part,
    struct,
    substr,
    transform,
    when,
)

from backlot.llm.expressions import extract_spans, null_to_empty
from backlot.operators.columns import named, project
from backlot.operators.joins import count_by, semi_join, anti_join
from backlot.operators.nesting import collect_sorted_list
from backlot.operators.windows import OrderedGroups, nulls_last, position, sum_before
from backlot.sources.scratch import write_counted

# Longer conversations are split across multiple tasks. This affects performance but not the result.
TURNS_PER_SLICE = 1000

PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}
ATTACHMENT_TYPES = ("image", "audio", "document")

_SLICE_KEYS = ["conv_id", "slice"]


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters, and the strings that must be escaped because a model would read them as control tokens.

    Escaping inserts a backslash after the first character of a control string, even if backslashes are already
    there, so removing one always restores the original text.
    """

    turn_start: str = "<|turn|>"
    role_end: str = "<|says|>"
    turn_end: str = "<|end|>"
    placeholder: str = "<|%s_%d|>"
    control_strings: Sequence[str] = ("<|", "<s>", "</s>", "[INST]", "[/INST]")
    loss_roles: Sequence[str] = ("assistant",)

    def __post_init__(self) -> None:
        markers = (self.turn_start, self.role_end, self.turn_end, self.placeholder)
        if not all(
            marker.startswith(tuple(self.control_strings)) for marker in markers
        ):
            raise ValueError(
                "every marker must start with a control string, or a text could forge it"
            )
        first_chars = {control[:1] for control in self.control_strings}
        suffixes = [control[1:] for control in self.control_strings]
        if (
            not all(suffixes)
            or first_chars & {*"".join(suffixes)}
            or {"\\", "\n"} & {*"".join(self.control_strings)}
        ):
            raise ValueError(
                "a control string needs a first character that none holds elsewhere, and no \\ or newline"
            )

    def _heads(self, backslash_pattern: str) -> str:
        return "|".join(
            f"{re.escape(s[0])}(?={backslash_pattern}{re.escape(s[1:])})"
            for s in self.control_strings
        )

    def escape(self, text: Column) -> Column:
        """The text without any control string."""
        return regexp_replace(text, self._heads(r"\\*+"), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Reverse `escape`, restoring the original text."""
        return regexp_replace(text, "(" + self._heads(r"\\++") + r")\\", "$1")


class FlattenedPart(NamedTuple):
    """The rendered text of a part and the number of tokens it expands to, which is null for text parts."""

    piece: Column
    tokens: Column


@dataclass(frozen=True)
class PartVisitor:
    """Flattens a part by dispatching on its type. Change the token rates or override a method for another model.

    An attachment counts as at least one tile, second or page, even if its size is null.
    """

    template: ChatTemplate = ChatTemplate()
    tile_pixels: int = 512
    tokens_per_tile: int = 256
    tokens_per_second: int = 25
    tokens_per_page: int = 1024

    def visit(self, part: Column, attachment_number: Column) -> FlattenedPart:
        """Flatten a part, numbering it if it is an attachment. A null or unknown type is treated as text."""
        piece, tokens = self.visit_text(part)
        for part_type in ATTACHMENT_TYPES:
            result = getattr(self, f"visit_{part_type}")(part, attachment_number)
            is_type = part["type"] == part_type
            piece = when(is_type, result.piece).otherwise(piece)
            tokens = when(is_type, result.tokens).otherwise(tokens)
        return FlattenedPart(piece, tokens)

    def visit_text(self, part: Column) -> FlattenedPart:
        """Render a text part with its control strings escaped."""
        return FlattenedPart(
            self.template.escape(null_to_empty(part["text"])), lit(None).cast("long")
        )

    def visit_image(self, part: Column, attachment_number: Column) -> FlattenedPart:
        """Render an image placeholder, counting tokens for each tile needed to cover the image."""
        tiles_x, tiles_y = (
            _ceil_at_least_one(part[dimension] / self.tile_pixels)
            for dimension in ("width", "height")
        )
        return self._attachment(
            part, attachment_number, tiles_x * tiles_y * self.tokens_per_tile
        )

    def visit_audio(self, part: Column, attachment_number: Column) -> FlattenedPart:
        """Render an audio placeholder, counting tokens per second with the duration rounded up."""
        return self._attachment(
            part,
            attachment_number,
            _ceil_at_least_one(part["seconds"]) * self.tokens_per_second,
        )

    def visit_document(self, part: Column, attachment_number: Column) -> FlattenedPart:
        """Render a document placeholder, counting tokens per page."""
        return self._attachment(
            part,
            attachment_number,
            _ceil_at_least_one(part["pages"]) * self.tokens_per_page,
        )

    def _attachment(
        self, part: Column, attachment_number: Column, tokens: Column
    ) -> FlattenedPart:
        return FlattenedPart(
            format_string(self.template.placeholder, part["type"], attachment_number),
            tokens,
        )


def _ceil_at_least_one(value: Column) -> Column:
    return greatest(ceil(value).try_cast("int"), lit(1)).cast("long")


def content_part(part_type: str, **fields: Column) -> Column:
    """Build a content part struct of the given type. Omitted ``PART_FIELDS`` are null."""
    values = {"type": lit(part_type), **fields}
    return struct(
        *[
            values.get(name, lit(None)).cast(dtype).alias(name)
            for name, dtype in PART_FIELDS.items()
        ]
    )


def _is_attachment(part: Column) -> Column:
    return part["type"].isin(*ATTACHMENT_TYPES)


def _turn_order() -> list[Column | str]:
    return [*nulls_last("turn"), "role", "parts"]


def _split_by_conversation_length(
    turns_df: DataFrame, parts: Column | None, slice_turns: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split turns into conversations that fit in one ``slice`` and longer conversations (None if there are none).

    For longer conversations, ``earlier_attachments`` counts the attachments in all preceding turns.
    """
    if slice_turns < 1:
        raise ValueError("a slice needs at least one turn")
    parts = (
        array(content_part("text", text=null_to_empty("text")))
        if parts is None
        else parts
    )
    non_empty_parts = when(size(parts) > 0, parts).otherwise(
        array(content_part("text"))
    )
    turns_df = project(
        turns_df,
        "conv_id",
        "turn",
        key=struct("conv_id"),
        role=null_to_empty("role"),
        parts=non_empty_parts,
    )
    long_keys_df, long_count = write_counted(
        count_by(turns_df, "key", "turns").where(col("turns") > slice_turns)
    )
    unsliced_df = turns_df.withColumns(
        dict.fromkeys(["slice", "earlier_attachments"], lit(0).cast("long"))
    )
    if not long_count:
        return unsliced_df, None
    numbered = OrderedGroups.of(
        semi_join(turns_df, long_keys_df, "key"), "conv_id", _turn_order()
    ).add(
        slice=position(),
        earlier_attachments=sum_before(size(F.filter("parts", _is_attachment))),
    )
    return anti_join(unsliced_df, long_keys_df, "key"), numbered.rows.withColumn(
        "slice", expr(f"(slice - 1) div {slice_turns}")
    )


def _flatten_parts(turns_df: DataFrame, visitor: PartVisitor) -> DataFrame:
    """Explode turns into one row per part, with its rendered ``piece``, its delimiters and its offsets in the slice."""
    template = visitor.template
    slice_window = Window.partitionBy(_SLICE_KEYS)
    turns_df = turns_df.withColumns(
        {
            "turn": row_number().over(slice_window.orderBy(_turn_order())),
            "last": size("parts") - 1,
        }
    )
    exploded_df = turns_df.select(
        *turns_df.drop("parts").columns, posexplode("parts").alias("index", "part")
    )

    running_window = slice_window.orderBy("turn", "index").rowsBetween(
        Window.unboundedPreceding, 0
    )
    attachment_number = F.min("earlier_attachments").over(running_window) + count_if(
        _is_attachment(col("part"))
    ).over(running_window)
    header = concat(
        lit(template.turn_start), template.escape(col("role")), lit(template.role_end)
    )
    flattened_df = exploded_df.withColumn("number", attachment_number).withColumns(
        {
            **visitor.visit(col("part"), col("number"))._asdict(),
            # The newline also prevents adjacent text parts from combining into a control string.
            "opening": when(col("index") == 0, header).otherwise("\n"),
            "closing": when(col("index") == col("last"), template.turn_end).otherwise(
                ""
            ),
        }
    )
    end = F.sum(F.length("opening") + F.length("piece") + F.length("closing")).over(
        running_window
    ) - F.length("closing")
    return flattened_df.withColumn("end", end).withColumn(
        "start", col("end") - F.length("piece")
    )


def _format_slices(turns_df: DataFrame, visitor: PartVisitor) -> DataFrame:
    def collect_sorted_if(condition: Column, *fields: Column | str) -> Column:
        return sort_array(collect_list(when(condition, struct(*fields))))

    is_text = isnull("tokens")
    segments = collect_sorted_if(
        lit(True), "start", concat("opening", "piece", "closing").alias("text")
    )
    aggregations = named(
        formatted=array_join(segments["text"], ""),
        loss_spans=collect_sorted_if(
            is_text & col("role").isin(*visitor.template.loss_roles), "start", "end"
        ),
        attachments=collect_sorted_if(
            ~is_text, "number", "part.type", "part.uri", "start", "end", "tokens"
        ),
        attachment_tokens=coalesce(F.sum("tokens"), lit(0)),
    )
    return _flatten_parts(turns_df, visitor).groupBy(_SLICE_KEYS).agg(*aggregations)


def _concat_slices(slices_df: DataFrame) -> DataFrame:
    """Concatenate each conversation's slices into one row, shifting spans by the length of the preceding slices."""

    def shift_span(span: Column) -> Column:
        return span.withField("start", span["start"] + col("before")).withField(
            "end", span["end"] + col("before")
        )

    def collect_in_order(value: Column) -> Column:
        return collect_sorted_list(value, ["slice"])

    length = F.length("formatted")
    offsets_df = slices_df.withColumn(
        "before",
        F.sum(length).over(Window.partitionBy("conv_id").orderBy("slice")) - length,
    )
    aggregations = named(
        formatted=array_join(collect_in_order(col("formatted")), ""),
        **{
            name: flatten(collect_in_order(transform(name, shift_span)))
            for name in ("loss_spans", "attachments")
        },
        attachment_tokens=F.sum("attachment_tokens"),
    )
    return offsets_df.groupBy("conv_id").agg(*aggregations)


def format_conversations(
    turns_df: DataFrame,
    parts: Column | None = None,
    visitor: PartVisitor = PartVisitor(),
    slice_turns: int = TURNS_PER_SLICE,
) -> DataFrame:
    """Format ``(conv_id, turn, role)`` rows into ``formatted``, ``loss_spans`` and ``attachments`` per conversation.

    ``parts`` is each turn's array of `content_part` structs and defaults to a single part from the ``text`` column.
    Parts within a turn are separated by newlines. ``loss_spans`` holds the ``(start, end)`` code point offsets of the
    text parts in turns with one of the template's loss roles. ``attachments`` holds
    ``(number, type, uri, start, end, tokens)`` in placeholder order, and ``attachment_tokens`` sums their tokens.

    Turns are ordered by ``turn`` with nulls last, then by role and content. Duplicate rows are kept as separate turns.
    A null role or text is treated as empty, a turn without parts has empty text, and rows with a null ``conv_id`` form
    one conversation. Other columns are ignored, and empty input returns no rows.

    Nothing is truncated, and the result does not depend on ``slice_turns``. Longer conversations are formatted in
    parallel slices, which a single task then concatenates. If one exceeds Spark's 2 GB limit, use `format_in_slices`.
    """
    short_df, long_df = _split_by_conversation_length(turns_df, parts, slice_turns)
    formatted_df = _format_slices(short_df, visitor).drop("slice")
    return (
        formatted_df
        if long_df is None
        else formatted_df.unionByName(_concat_slices(_format_slices(long_df, visitor)))
    )


def format_in_slices(
    turns_df: DataFrame,
    parts: Column | None = None,
    visitor: PartVisitor = PartVisitor(),
    slice_turns: int = TURNS_PER_SLICE,
) -> DataFrame:
    """Like `format_conversations`, but return one row per ``slice`` of ``slice_turns`` turns to bound task memory.

    Slices are numbered from 0 and concatenate to the full conversation text. Span offsets are relative to their slice.
    """
    short_df, long_df = _split_by_conversation_length(turns_df, parts, slice_turns)
    return _format_slices(
        short_df if long_df is None else short_df.unionByName(long_df), visitor
    )


def parse_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse formatted text back into an array of ``(role, text)`` turns. Placeholders remain in the text."""

    def parse_turn(turn: Column) -> Column:
        role, text = (
            split_part(turn, lit(template.role_end), lit(index)) for index in (1, 2)
        )
        role = substr(role, lit(len(template.turn_start) + 1))
        return struct(
            *named(role=template.unescape(role), text=template.unescape(text))
        )

    return transform(
        F.filter(
            split(formatted, re.escape(template.turn_end)), lambda turn: turn != ""
        ),
        parse_turn,
    )


def digest_conversations(
    conversations_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute checksums from the output of `format_conversations`, for validation against the input turns.

    ``turns_sha256`` covers the role and text of every turn, each followed by a newline. ``loss_chars`` and
    ``loss_sha256`` cover the unescaped text under the loss mask.
    """

    def serialize_turn(turn: Column) -> Column:
        return concat(turn["role"], lit("\n"), turn["text"], lit("\n"))

    text = col("formatted")
    loss_text = array_join(
        transform(extract_spans(text, col("loss_spans")), template.unescape), ""
    )
    return project(
        conversations_df.withColumns(
            {"turns": parse_turns(text, template), "loss": loss_text}
        ),
        "conv_id",
        n_turns=size("turns").cast("long"),
        turns_sha256=sha2(array_join(transform("turns", serialize_turn), ""), 256),
        loss_chars=F.length("loss").cast("long"),
        loss_sha256=sha2("loss", 256),
        formatted_chars=F.length(text).cast("long"),
    )
