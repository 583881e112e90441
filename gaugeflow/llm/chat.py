"""Convert multi-speaker dialogues into chat training examples, one per speaker.

In each example, one speaker's turns take the assistant role and count towards the loss, while the
other speakers appear as named users. For example, a dialogue between Ana and Bo produces ::

    <|im_start|>user name=Ana            <|im_start|>assistant
    Is it raining?<|im_end|>             Is it raining?<|im_end|>
    <|im_start|>assistant                <|im_start|>user name=Bo
    Since noon.<|im_end|>                Since noon.<|im_end|>
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    floor,
    length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
)

from gaugeflow.llm import ragged
from gaugeflow.llm.batches import Columns, annotate
from gaugeflow.llm.staging import materialize_table
from gaugeflow.llm.tokens import Encoder, TokenizerFile
from gaugeflow.operators.joins import lookup_join

UNKNOWN_SPEAKER = "unknown"


@dataclass(frozen=True)
class ChatTemplate:
    """Message format: ``opening``, role and name, a newline, content, ``closing``, ``gap``."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    gap: str = "\n"

    def defused(self, text: Column) -> Column:
        """Escape template markers by inserting a space, so the text cannot inject a message."""
        for marker in filter(None, (self.opening, self.closing)):
            text = replace(text, lit(marker), lit(f"{marker[0]} {marker[1:]}"))
        return text


def render_perspectives(
    turns_df: DataFrame,
    *,
    speaker: str = "role",
    system_speakers: Sequence[str] = ("system",),
    template: ChatTemplate = ChatTemplate(),
    max_turns: int = 64,
) -> DataFrame:
    """Render each conversation once per participant, with that participant as the assistant.

    ``turns_df`` must have ``conv_id``, ``turn``, ``text`` and the column named by ``speaker``;
    other columns are ignored. Each participant gets the full dialogue, in rows of ``conv_id``,
    ``part`` (zero-based), ``assistant``, ``messages`` (``role``, ``name``, ``content``), the
    rendered ``text``, and ``loss_spans``: the half-open code point ranges in that row's text that
    cover the assistant's content and closing marker.

    ``max_turns`` only limits the row size. Parts are chunks of one example, not standalone
    examples: every participant gets all parts, including those where they have no turn, and
    concatenating them in ``part`` order gives the full rendering.

    System speakers keep the role ``system``. A null speaker becomes a user named ``unknown``.
    Neither counts as a participant, so a conversation with no other speakers produces no rows. Null
    text is treated as empty. Turns are deduplicated and ordered by turn number (nulls last), then
    by speaker and text. Rows with a null ``conv_id`` form one conversation. Empty input produces
    empty output.
    """
    if max_turns < 1:
        raise ValueError("max_turns must be at least 1")
    turn_struct = struct(
        col("turn").isNull().alias("unnumbered"),
        "turn",
        col(speaker).cast("string").alias("speaker"),
        coalesce("text", lit("")).alias("content"),
    )
    # Wrap the id in a struct to make the join key null-safe.
    keyed_df = turns_df.select(
        struct("conv_id").alias("key"), turn_struct.alias("said")
    )
    messages = transform(
        "dialogue", lambda turn: _build_message(turn, system_speakers, template)
    )
    return (
        _expand_perspectives(keyed_df, system_speakers, max_turns)
        .select("key.conv_id", "part", "assistant", messages.alias("messages"))
        .withColumns(_build_rendered_columns(template))
    )


def with_token_masks(
    examples_df: DataFrame,
    *,
    tokenizer_path: str | None = None,
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Tokenize ``text`` into ``input_ids`` and add a ``loss_mask`` derived from ``loss_spans``.

    The text is tokenized span by span, so no token crosses a span boundary. Null text produces no
    tokens, and null spans exclude every token from the loss. Existing columns with the same names
    are replaced.

    Only the ``template`` markers, which are escaped inside turns, are encoded as special tokens.
    Any other special token in a turn, such as the end-of-text token, is encoded as plain text.
    """
    markers = template.opening, template.closing
    encoder = Encoder(TokenizerFile.read(tokenizer_path, special=markers))

    def tokenize(texts, spans) -> Columns:
        data, text_offsets = ragged.from_binaries(texts)
        char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        span_counts = spans.value_lengths().fill_null(0).to_numpy()
        text_starts = np.repeat(
            np.searchsorted(char_offsets, text_offsets[:-1]), span_counts
        )
        char_bounds = [
            text_starts + spans.flatten().field(name).to_numpy()
            for name in ("start", "end")
        ]
        byte_bounds = char_offsets[np.column_stack(char_bounds).ravel()]
        segment_offsets = np.insert(
            byte_bounds, 2 * ragged.counts_to_offsets(span_counts), text_offsets
        )
        token_ids, token_offsets = encoder.encode(
            ragged.to_binaries(data, segment_offsets).view("string")
        )
        is_loss_span = (
            ragged.concat_ranges(np.zeros_like(span_counts), 2 * span_counts + 1) % 2
            == 1
        )
        row_offsets = token_offsets[ragged.counts_to_offsets(2 * span_counts + 1)]
        return {
            "input_ids": ragged.to_lists(token_ids, row_offsets),
            "loss_mask": ragged.to_lists(
                np.repeat(is_loss_span, np.diff(token_offsets)), row_offsets
            ),
        }

    schema = "input_ids array<int>, loss_mask array<boolean>"
    return annotate(
        examples_df, tokenize, schema, make_valid_utf8("text"), col("loss_spans")
    )


def _expand_perspectives(
    keyed_df: DataFrame, system_speakers: Sequence[str], max_turns: int
) -> DataFrame:
    """Return each ``part``'s ``dialogue`` once per participant (``assistant``) in the conversation."""

    def is_participant(name: Column) -> Column:
        return name.isNotNull() & ~name.isin(*system_speakers)

    dialogue = sort_array(collect_set("said")).alias("dialogue")
    turn_counts_df = keyed_df.groupBy("key").count()
    long_keys_df = materialize_table(
        turn_counts_df.filter(col("count") > max_turns).select("key")
    )
    participants = F.filter(array_distinct("dialogue.speaker"), is_participant)
    short_dialogues_df = (
        lookup_join(keyed_df, long_keys_df, ["key"], "left_anti", spread_by=["said"])
        .groupBy("key")
        .agg(dialogue)
        .select("*", lit(0).alias("part"), explode(participants).alias("assistant"))
    )
    # Range partitioning spreads even a single huge conversation evenly across partitions. The
    # per-partition row counts then give each turn's position.
    sorted_df = materialize_table(
        lookup_join(keyed_df, long_keys_df, ["key"], "left_semi", spread_by=["said"])
        .distinct()
        .orderBy("key", "said")
        .withColumns(
            {"range": spark_partition_id(), "row": monotonically_increasing_id()}
        )
    )
    speakers_df = sorted_df.select("key", col("said.speaker").alias("assistant"))
    participants_df = speakers_df.filter(is_participant(col("assistant"))).distinct()
    parts_df = (
        _with_part_index(sorted_df, max_turns).groupBy("key", "part").agg(dialogue)
    )
    return lookup_join(
        parts_df, participants_df, ["key"], spread_by=["part"]
    ).unionByName(short_dialogues_df)


def _with_part_index(sorted_df: DataFrame, max_turns: int) -> DataFrame:
    """Add each turn's ``part`` index, based on its partition id (``range``) and ``row`` id."""
    preceding_turns = F.sum("turns").over(
        Window.partitionBy("key").orderBy("range")
    ) - col("turns")
    offsets_df = (
        sorted_df.groupBy("key", "range")
        .agg(count("*").alias("turns"), F.min("row").alias("first_row"))
        .select("key", "range", (preceding_turns - col("first_row")).alias("shift"))
    )
    joined_df = lookup_join(
        sorted_df, offsets_df, ["key", "range"], spread_by=["row"], salts=2
    )
    part = floor((col("row") + col("shift")) / max_turns).alias("part")
    return joined_df.select("key", "said", part)


def _build_message(
    turn: Column, system_speakers: Sequence[str], template: ChatTemplate
) -> Column:
    role = (
        when(turn["speaker"] == col("assistant"), "assistant")
        .when(turn["speaker"].isin(*system_speakers), "system")
        .otherwise("user")
    )
    name = template.defused(coalesce(turn["speaker"], lit(UNKNOWN_SPEAKER)))
    return struct(
        role.alias("role"),
        when(role == "user", regexp_replace(name, r"\s+", "_")).alias("name"),
        template.defused(make_valid_utf8(turn["content"])).alias("content"),
    )


def _build_rendered_columns(template: ChatTemplate) -> dict[str, Column]:
    def render_header(message: Column) -> Column:
        label = concat_ws(" name=", message["role"], message["name"])
        return concat(lit(template.opening), label, lit("\n"))

    def render_message(message: Column) -> Column:
        return concat(
            render_header(message),
            message["content"],
            lit(template.closing + template.gap),
        )

    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc["length"] + length(render_header(message))
        end = start + length(message["content"]) + len(template.closing)
        extended = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(message["role"] == "assistant", extended).otherwise(acc["spans"])
        return struct((end + len(template.gap)).alias("length"), spans.alias("spans"))

    empty_spans = array().cast("array<struct<start: int, end: int>>")
    initial_acc = struct(lit(0).alias("length"), empty_spans.alias("spans"))
    return {
        "text": array_join(transform("messages", render_message), ""),
        "loss_spans": aggregate("messages", initial_acc, accumulate_spans)["spans"],
    }
