"""Format conversations with typed content parts for training, using only Spark expressions.

Each turn is rendered as ``<turn>role<body>content</turn>`` followed by a newline. The content has
one part per line: text, or an ``<image>``, ``<audio>`` or ``<document>`` attachment placeholder.
Control tags in a text or role are escaped by inserting a backslash after the ``<``, even if there
are backslashes already. This prevents turn injection and is fully reversible with :func:`unescape`.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    element_at,
    expr,
    flatten,
    get,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from wikilake.functions.columns import evaluate_once
from wikilake.llm.batches import map_batches
from wikilake.operators.keyed import broadcast_if_small
from wikilake.operators.ordered import running_sum, scan
from wikilake.session import materialize

PART_SCHEMA = """STRUCT<
    type: STRING, text: STRING, uri: STRING, width: INT, height: INT, seconds: DOUBLE, pages: INT
>"""

_OPEN = "<turn>"
_BODY = "<body>"
_CLOSE = "</turn>\n"
_CONTROL_TAG_PATTERN = "(?:/?turn|body|image|audio|document)>"
_DIGEST_COLUMNS = ("turns_sha256", "loss_sha256")


def escape(text: Column) -> Column:
    return regexp_replace(text, rf"<(?=\\*+{_CONTROL_TAG_PATTERN})", r"<\\")


def unescape(text: Column) -> Column:
    return regexp_replace(text, rf"<\\(?=\\*+{_CONTROL_TAG_PATTERN})", "<")


def text_parts(text: Column | str) -> Column:
    """Build the ``parts`` array for a text-only turn."""
    return array(struct(lit("text"), text, *[lit(None)] * 5).cast(PART_SCHEMA))


@dataclass(frozen=True)
class PartVisitor:
    """Renders a content part as ``text`` and computes the token count of attachments.

    Subclass it for models that count tokens differently. An attachment with a missing or invalid
    size defaults to one patch, one second or one page.
    """

    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 256

    def visit(self, part: Column) -> Column:
        """Dispatch on the part's type, treating null as text and unknown types as documents."""
        part_type = coalesce(part["type"], lit("text"))
        return (
            when(part_type == "text", self.visit_text(part))
            .when(part_type == "image", self.visit_image(part))
            .when(part_type == "audio", self.visit_audio(part))
            .otherwise(self.visit_document(part))
        )

    def visit_text(self, part: Column) -> Column:
        return self.flattened("text", escape(coalesce(part["text"], lit(""))))

    def visit_image(self, part: Column) -> Column:
        patch_cols, patch_rows = (
            _ceil_or_default(part[dim] / self.patch_pixels)
            for dim in ("width", "height")
        )
        return self.flattened(
            "image", lit("<image>"), part["uri"], patch_cols * patch_rows
        )

    def visit_audio(self, part: Column) -> Column:
        n_tokens = _ceil_or_default(
            part["seconds"] * self.tokens_per_second, self.tokens_per_second
        )
        return self.flattened("audio", lit("<audio>"), part["uri"], n_tokens)

    def visit_document(self, part: Column) -> Column:
        n_tokens = _ceil_or_default(part["pages"]) * self.tokens_per_page
        return self.flattened("document", lit("<document>"), part["uri"], n_tokens)

    @staticmethod
    def flattened(
        part_type: str,
        text: Column,
        uri: Column | None = None,
        n_tokens: Column | None = None,
    ) -> Column:
        return struct(
            lit(part_type).alias("type"),
            text.alias("text"),
            lit(uri).cast("string").alias("uri"),
            lit(n_tokens).cast("long").alias("n_tokens"),
        )


def format_conversations(
    turns: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    trained_role: str = "assistant",
    segment_chars: int = 2**18,
) -> DataFrame:
    """Format (``conv_id``, ``turn``, ``role``, ``parts``) rows as conversation training text.

    Each conversation produces one row, unless it is too long for a single task: each turn is
    assigned to the ``segment`` of ``segment_chars`` code points in which it starts. The output has
    ``conv_id``, ``segment``, ``n_turns``, ``text``, ``loss_spans`` (``start``, ``length``) for the
    text parts of ``trained_role``, ``attachments`` (``start``, ``type``, ``uri``, ``n_tokens``) in
    placeholder order, and their total ``attachment_tokens``. Offsets are zero-based code point
    positions in that row's text.

    Null roles, texts and part arrays are treated as empty, null turn numbers sort first, and rows
    with a null ID form one conversation. Rows with the same turn number are all preserved, including
    duplicates, and are ordered by role and then by the SHA-256 of their content. Text is never
    truncated. Extra columns are ignored, and empty input returns no rows.
    """
    rendered_df = _render_turns(turns, visitor, trained_role)
    start_offset = running_sum(length("text"), inclusive=False)
    offsets_df = scan(
        rendered_df,
        ["conv_id"],
        ["turn", "role", "tie", "last_tie"],
        start=start_offset,
    )
    segment = expr(f"start DIV {segment_chars}").alias("segment")
    turn = struct("start", "text", "loss_spans", "attachments")
    segments_df = offsets_df.groupBy("conv_id", segment).agg(
        F.min("start").alias("origin"), sort_array(collect_list(turn)).alias("turns")
    )

    def flatten_field(field: str) -> Column:
        def shift_offsets(turn: Column) -> Column:
            shift = turn["start"] - col("origin")
            return transform(
                turn[field], lambda x: x.withField("start", x["start"] + shift)
            )

        return flatten(transform("turns", shift_offsets)).alias(field)

    formatted_df = segments_df.select(
        "conv_id",
        "segment",
        size("turns").cast("long").alias("n_turns"),
        array_join("turns.text", "").alias("text"),
        flatten_field("loss_spans"),
        flatten_field("attachments"),
    )
    return formatted_df.withColumn(
        "attachment_tokens", _array_sum(col("attachments.n_tokens"))
    )


def parse_turns(text: Column) -> Column:
    """Parse formatted text into the ``role`` and unescaped ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        role, content = (substring_index(turn, _BODY, side) for side in (1, -1))
        content = substring_index(content, _CLOSE, 1)
        return struct(unescape(role).alias("role"), unescape(content).alias("text"))

    return transform(array_remove(split(text, _OPEN), ""), parse_turn)


def extract_trained_text(text: Column, loss_spans: Column) -> Column:
    """Extract, unescape and concatenate the text covered by the loss mask."""
    span_texts = transform(
        loss_spans, lambda span: text.substr(span["start"] + 1, span["length"])
    )
    return array_join(transform(span_texts, unescape), "")


def audit_conversations(
    formatted_df: DataFrame, max_collected_segments: int = 32
) -> DataFrame:
    """Parse formatted conversations and compute counts and checksums to reconcile with the source.

    ``turns_sha256`` covers the role and text of every turn, each followed by a newline, and
    ``loss_sha256`` covers the text under the loss mask. Spark can only hash whole strings, so it
    handles conversations that fit within ``max_collected_segments``. An initial pass finds longer
    ones. Hashing is sequential, so each of those is streamed through one Python task by segment.
    """
    turns = parse_turns(col("text"))
    parsed_df = formatted_df.withColumns(
        {
            "turns": turns,
            "trained": extract_trained_text(col("text"), col("loss_spans")),
        }
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn["role"], turn["text"], lit(""))
    )
    # Per-segment input for each output column: either text to hash or a number to sum.
    metrics = {
        "n_turns": size("turns"),
        "turns_sha256": array_join(lines, ""),
        "loss_chars": length("trained"),
        "loss_sha256": col("trained"),
        "formatted_chars": length("text"),
        "n_attachments": size("attachments"),
        "attachment_tokens": col("attachment_tokens"),
    }

    def hash_segments(text: Column) -> Column:
        segments = sort_array(collect_list(struct("segment", text.alias("text"))))
        return sha2(array_join(segments["text"], ""), 256)

    aggs = [
        (hash_segments if name in _DIGEST_COLUMNS else F.sum)(metrics[name]).alias(name)
        for name in metrics
    ]
    overflow_df = formatted_df.where(col("segment") >= max_collected_segments)
    long_ids_df = materialize(
        overflow_df.select(col("conv_id").alias("long_id")).distinct()
    )
    if not (n_long := long_ids_df.count()):
        return parsed_df.groupBy("conv_id").agg(*aggs)

    long_ids_df = broadcast_if_small(long_ids_df, n_long)
    join_condition = expr("conv_id <=> long_id")
    short_audit_df = (
        parsed_df.join(long_ids_df, join_condition, "left_anti")
        .groupBy("conv_id")
        .agg(*aggs)
    )
    metrics |= {name: metrics[name].cast("binary") for name in _DIGEST_COLUMNS}
    long_segments_df = (
        parsed_df.join(long_ids_df, join_condition, "left_semi")
        .select(
            "conv_id",
            "segment",
            *(metric.alias(name) for name, metric in metrics.items()),
        )
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "segment")
        .drop("segment")
    )
    aggregate_partition = partial(
        _aggregate_segments, to_arrow_schema(short_audit_df.schema)
    )
    return short_audit_df.unionByName(
        map_batches(long_segments_df, aggregate_partition, short_audit_df.schema)
    )


def _aggregate_segments(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Hash and sum each conversation's sorted segments, keeping one batch in memory at a time."""
    rows = chain.from_iterable(batch.to_pylist() for batch in batches)
    for conv_id, segments in groupby(rows, lambda row: row.pop("conv_id")):
        hashers, sums = {name: hashlib.sha256() for name in _DIGEST_COLUMNS}, Counter()
        for segment in segments:
            for name, hasher in hashers.items():
                hasher.update(segment.pop(name))
            sums.update(
                {name: value for name, value in segment.items() if value is not None}
            )
        checksums = {name: hasher.hexdigest() for name, hasher in hashers.items()}
        yield pa.RecordBatch.from_pylist(
            [{"conv_id": conv_id, **sums, **checksums}], schema
        )


def _ceil_or_default(value: Column, default: int = 1) -> Column:
    return when((value > 0) & (value < 2**31), ceil(value)).otherwise(default)


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)


def _render_turns(
    turns: DataFrame, visitor: PartVisitor, trained_role: str
) -> DataFrame:
    """Render each turn's ``text``, with ``loss_spans`` and ``attachments`` offsets relative to it."""
    parts = coalesce(transform("parts", lambda part: visitor.visit(part)), array())
    role = coalesce("role", lit(""))
    parts_df = turns.select(
        "conv_id",
        "turn",
        role.alias("role"),
        concat(lit(_OPEN), escape(role), lit(_BODY)).alias("head"),
        evaluate_once(parts).alias("parts"),
    )
    start_offsets = aggregate(
        "parts",
        array(length("head").cast("long")),
        lambda acc, part: array_append(
            acc, element_at(acc, -1) + length(part.text) + 1
        ),
    )
    offsets_df = parts_df.withColumn("starts", evaluate_once(start_offsets)).withColumn(
        "parts",
        transform("parts", lambda part, i: part.withField("start", get("starts", i))),
    )
    is_trained = col("role") == trained_role
    loss_spans = transform(
        F.filter(
            "parts", lambda part: is_trained & (part.type == "text") & (part.text != "")
        ),
        lambda part: struct(
            part.start.alias("start"), length(part.text).alias("length")
        ),
    )
    attachments = transform(
        F.filter("parts", lambda part: part.type != "text"),
        lambda part: struct(
            *(part[n].alias(n) for n in ("start", "type", "uri", "n_tokens"))
        ),
    )
    content = array_join("parts.text", "\n")
    return offsets_df.select(
        "conv_id",
        "turn",
        "role",
        unhex(sha2(content, 256)).alias("tie"),
        xxhash64("parts").alias("last_tie"),
        concat("head", content, lit(_CLOSE)).alias("text"),
        loss_spans.alias("loss_spans"),
        attachments.alias("attachments"),
    )
