r"""Flatten conversations of typed content parts into training text, using only Spark SQL.

    <turn><role>user</role>What is this?
    <image 1></turn>
    <turn><role>assistant</role>A cat.</turn>

Within roles and message text, anything resembling one of these tags is escaped with a backslash
after the '<', as in `<\/turn>`. Other text is unchanged; `unescape` restores the original exactly.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    asc,
    asc_nulls_last,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    floor,
    format_string,
    greatest,
    length,
    lit,
    octet_length,
    posexplode,
    regexp_replace,
    row_number,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from lootlake.llm.corpus import is_broadcastable
from lootlake.operators.history import with_preceding_aggregates
from lootlake.session import materialize

PART_SCHEMA = (
    "struct<type: string, text: string, uri: string, "
    "width: int, height: int, seconds: double, pages: int>"
)

_TAG_LOOKAHEAD = r"(?=\\*+/?(?:turn|role|image|audio|document))"


def escape(text: Column) -> Column:
    return regexp_replace(text, f"<{_TAG_LOOKAHEAD}", r"<\\")


def unescape(text: Column) -> Column:
    return regexp_replace(text, rf"<\\{_TAG_LOOKAHEAD}", "<")


def text_parts(text: Column) -> Column:
    """Build the `parts` array for a plain-text message."""
    null_fields = (
        lit(None).alias(name) for name in ("uri", "width", "height", "seconds", "pages")
    )
    return array(
        struct(lit("text").alias("type"), text.alias("text"), *null_fields).cast(
            PART_SCHEMA
        )
    )


class PartVisitor(ABC):
    """Builds a column expression that dispatches on a content part's type.

    A null type is treated as text, and an unrecognized type as a document.
    """

    def visit(self, part: Column) -> Column:
        return (
            when(coalesce(part["type"] == "text", lit(True)), self.text(part))
            .when(part["type"] == "image", self.image(part))
            .when(part["type"] == "audio", self.audio(part))
            .otherwise(self.document(part))
        )

    @abstractmethod
    def text(self, part: Column) -> Column: ...

    @abstractmethod
    def image(self, part: Column) -> Column: ...

    @abstractmethod
    def audio(self, part: Column) -> Column: ...

    @abstractmethod
    def document(self, part: Column) -> Column: ...


@dataclass(frozen=True)
class PartFlattener(PartVisitor):
    """Flattens a part to (kind, text, uri, tokens), where `tokens` is its model token count.

    Images are scaled down to fit `max_image_side` and cost one token per patch. Text tokens are
    estimated from byte length. A null, non-finite or non-positive size defaults to
    `max_image_side`, one second or one page.
    """

    bytes_per_token: float = 4.0
    patch_side: int = 28
    max_image_side: int = 1120
    audio_tokens_per_second: float = 25.0
    tokens_per_page: int = 256

    def text(self, part: Column) -> Column:
        text = escape(coalesce(part["text"], lit("")))
        return self._flat(
            "text", text, lit(None), octet_length(text) / self.bytes_per_token
        )

    def image(self, part: Column) -> Column:
        width, height = (
            _positive_or_default(part[side], self.max_image_side)
            for side in ("width", "height")
        )
        longest_side = greatest(width, height, lit(self.max_image_side))
        patch_cols, patch_rows = (
            ceil(side * self.max_image_side / (longest_side * self.patch_side))
            for side in (width, height)
        )
        return self._flat("image", lit(None), part["uri"], patch_cols * patch_rows)

    def audio(self, part: Column) -> Column:
        tokens = _positive_or_default(part["seconds"], 1) * self.audio_tokens_per_second
        return self._flat("audio", lit(None), part["uri"], tokens)

    def document(self, part: Column) -> Column:
        tokens = _positive_or_default(part["pages"], 1) * self.tokens_per_page
        return self._flat("document", lit(None), part["uri"], tokens)

    @staticmethod
    def _flat(kind: str, text: Column, uri: Column, tokens: Column) -> Column:
        flattened = struct(lit(kind), text, uri, ceil(tokens))
        return flattened.cast(
            "struct<kind: string, text: string, uri: string, tokens: long>"
        )


def _positive_or_default(value: Column, default: int) -> Column:
    return when((value > 0) & (value < 2**31), value).otherwise(default).cast("double")


def format_conversations(
    messages: DataFrame,
    flattener: PartFlattener = PartFlattener(),
    trained_role: str = "assistant",
    turns_per_segment: int = 256,
) -> DataFrame:
    """Format messages (conv_id, turn, role, parts) into one row per conversation and `segment`.

    Conversations are split every `turns_per_segment` messages so that no task has to hold a long
    one in full; `is_whole` marks those that fit in a single segment. Each row has the formatted
    `text`, the `loss_spans` of the trained role's text parts as zero-based code point offsets, the
    `attachments` in placeholder order, `n_turns`, and `n_tokens` across all parts, including
    expanded attachments. Parts are separated by a newline.

    Messages are ordered by turn (nulls last), with ties broken by role and content. Duplicate rows
    are kept. A null role or text, or a null or empty parts array, is treated as an empty string.
    Messages with a null conv_id form one conversation. Other columns are ignored.
    """
    parts = when(size("parts") > 0, col("parts")).otherwise(text_parts(lit("")))
    flattened = messages.select(
        "conv_id",
        "turn",
        coalesce("role", lit("")).alias("role"),
        transform(parts, flattener.visit).alias("parts"),
    )
    turn_window = Window.partitionBy("conv_id", "segment").orderBy(*_message_order())
    numbered = _assign_segments(flattened, turns_per_segment).withColumn(
        "place", row_number().over(turn_window)
    )
    exploded_parts = numbered.select(
        "conv_id",
        "segment",
        "is_whole",
        "place",
        "role",
        size("parts").alias("n_parts"),
        posexplode("parts").alias("index", "part"),
    )

    part_window = Window.partitionBy("conv_id", "segment").orderBy("place", "index")
    is_text = col("part.kind") == "text"
    is_first = col("index") == 0
    turn_prefix = concat(lit("<turn><role>"), escape(col("role")), lit("</role>"))
    placeholder = format_string("<%s %d>", "part.kind", "number")
    part_suffix = when(col("index") == col("n_parts") - 1, "</turn>\n").otherwise("\n")
    rendered_parts = (
        exploded_parts.withColumn("number", count_if(~is_text).over(part_window))
        .withColumn("body", when(is_text, col("part.text")).otherwise(placeholder))
        .withColumn(
            "written",
            concat(when(is_first, turn_prefix).otherwise(""), "body", part_suffix),
        )
        .withColumn(
            "end", F.sum(length("written")).over(part_window) - length(part_suffix)
        )
        .withColumn("start", col("end") - length("body"))
    )

    def collect_sorted(condition: Column, *fields: str) -> Column:
        return sort_array(collect_list(when(condition, struct(*fields))))

    attachment_fields = ("number", "part.kind", "part.uri", "start", "part.tokens")
    return rendered_parts.groupBy("conv_id", "segment", "is_whole").agg(
        array_join(collect_sorted(lit(True), "start", "written")["written"], "").alias(
            "text"
        ),
        collect_sorted(is_text & (col("role") == trained_role), "start", "end").alias(
            "loss_spans"
        ),
        collect_sorted(~is_text, *attachment_fields).alias("attachments"),
        count_if(is_first).alias("n_turns"),
        F.sum("part.tokens").alias("n_tokens"),
    )


def _message_order() -> list[Column]:
    return [asc_nulls_last("turn"), asc("role"), asc("parts")]


def _assign_segments(messages: DataFrame, turns_per_segment: int) -> DataFrame:
    """Add `segment` and `is_whole`, sorting only the conversations that need to be split."""
    keyed = messages.withColumn("key", struct("conv_id"))
    oversized_keys = materialize(
        keyed.groupBy("key")
        .count()
        .filter(col("count") > turns_per_segment)
        .drop("count")
    )
    unsplit_columns = {"segment": lit(0).cast("long"), "is_whole": lit(True)}
    if oversized_keys.isEmpty():
        return keyed.withColumns(unsplit_columns)
    oversized_keys = (
        broadcast(oversized_keys)
        if is_broadcastable(oversized_keys)
        else oversized_keys
    )
    oversized = keyed.join(oversized_keys, "key", "left_semi")
    numbered = with_preceding_aggregates(
        oversized, ["conv_id"], _message_order(), segment=(F.sum, lit(1))
    )
    split_columns = {
        "segment": floor(coalesce("segment", lit(0)) / turns_per_segment),
        "is_whole": lit(False),
    }
    unsplit = keyed.join(oversized_keys, "key", "left_anti").withColumns(
        unsplit_columns
    )
    return unsplit.unionByName(numbered.withColumns(split_columns).drop("place"))


def parse_turns(text: Column) -> Column:
    """Parse formatted text into an array of (role, text), keeping attachment placeholders."""

    def parse_turn(turn_text: Column) -> Column:
        role, body = (unescape(split(turn_text, "</?role>")[index]) for index in (1, 2))
        return struct(role.alias("role"), body.alias("text"))

    return transform(array_remove(split(text, "</turn>\n"), ""), parse_turn)


def extract_loss_text(text: Column, loss_spans: Column) -> Column:
    """Concatenate the unescaped text of all loss spans, without a separator."""

    def extract_span(span: Column) -> Column:
        start = span["start"].cast("int")
        end = span["end"].cast("int")
        return unescape(text.substr(start + 1, end - start))

    return array_join(transform(loss_spans, extract_span), "")


def audit_formatting(formatted: DataFrame) -> DataFrame:
    """Parse each formatted conversation and compute checksums to compare with the source.

    `turns_sha256` hashes each turn's role and text, each followed by a newline, and `loss_sha256`
    hashes the text in the loss spans. SHA-256 digests cannot be merged, so all segments of a split
    conversation are aggregated and must fit in one row. No other text is shuffled.
    """

    def serialize_turn(turn: Column) -> Column:
        return concat_ws("\n", turn["role"], turn["text"], lit(""))

    def hash_segments(text: Column) -> Column:
        is_whole = col("is_whole")
        segment = struct("segment", text.alias("text"))
        full_text = array_join(
            sort_array(collect_list(when(~is_whole, segment)))["text"], ""
        )
        return coalesce(F.max(when(is_whole, sha2(text, 256))), sha2(full_text, 256))

    parsed = formatted.select(
        "*",
        transform(parse_turns(col("text")), serialize_turn).alias("turns"),
        extract_loss_text(col("text"), col("loss_spans")).alias("trained"),
    )
    return parsed.groupBy("conv_id").agg(
        F.sum(size("turns")).alias("n_turns"),
        hash_segments(array_join("turns", "")).alias("turns_sha256"),
        F.sum(length("trained")).alias("loss_chars"),
        hash_segments(col("trained")).alias("loss_sha256"),
        F.sum(length("text")).alias("formatted_chars"),
        F.sum("n_tokens").alias("n_tokens"),
    )
