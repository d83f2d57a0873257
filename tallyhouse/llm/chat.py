"""Convert multi-speaker conversations into ChatML training examples, one per speaker.

In each example, the target speaker takes the assistant role and all other speakers become named users::

    <|im_start|>user name=ana
    Shall we meet at noon?<|im_end|>
    <|im_start|>assistant
    Noon suits me.<|im_end|>

The loss mask covers the target speaker's message contents and end tokens. Masks are derived from the turns, never
by searching the rendered text, so a special token string inside a message cannot affect them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.errors import ConfigError
from tallyhouse.llm import ragged
from tallyhouse.llm.bpe import ID, BytePairCodec
from tallyhouse.llm.documents import text_of, expand_struct
from tallyhouse.llm.tasks import chunked_udf
from tallyhouse.operators.lookup import Lookup, look_up
from tallyhouse.operators.ordering import add_row_numbers
from tallyhouse.sources import scratch

START, END = "<|im_start|>", "<|im_end|>"
SYSTEM, UNKNOWN = "system", "unknown"

_TURN_ORDER = ("is_unnumbered", "turn", "role", "text")


def render_per_speaker(turns_df: DataFrame, turns_per_example: int = 512) -> DataFrame:
    """Render ``turns_df`` (``conv_id``, ``turn``, ``role``, ``text``) once per speaker, identified by ``role``.

    Returns ``conv_id``, ``part``, ``speaker``, ``messages`` (header, content, trained), the rendered ``text``,
    and ``loss_spans`` as zero-based code point offsets into that text. Other columns are dropped.

    System messages keep their role; a system-only conversation yields one example with a null speaker and no
    loss spans. Null or empty roles become 'unknown', null texts become empty, and rows with a null ``conv_id``
    form one conversation. Turns are sorted by ``turn`` (nulls last), then role and text; duplicates are kept.
    Texts are never truncated, and empty input returns no rows.

    Args:
        turns_per_example: maximum turns per example. Longer conversations are split into parts numbered from 0,
            each rendered for its own speakers. This bounds the turns a task collects per group without dropping any.
    """
    if turns_per_example < 1:
        raise ConfigError("an example needs room for at least one turn")
    role = F.coalesce(F.nullif(text_of("role"), F.lit("")), F.lit(UNKNOWN))
    normalized_df = turns_df.select(
        "conv_id", F.isnull("turn"), "turn", role, text_of()
    ).toDF("conv_id", *_TURN_ORDER)
    sorted_turns = F.sort_array(F.collect_list(F.struct(*_TURN_ORDER))).alias("turns")
    parts_df = (
        _assign_parts(normalized_df, turns_per_example)
        .groupBy("conv_id", "part")
        .agg(sorted_turns)
    )
    per_speaker_df = parts_df.withColumn(
        "speaker", F.explode_outer(F.array_except("turns.role", F.lit([SYSTEM])))
    )
    examples_df = per_speaker_df.select(
        "conv_id",
        "part",
        "speaker",
        F.transform("turns", _build_message).alias("messages"),
    )
    return examples_df.withColumns(
        {
            "text": F.array_join(F.transform("messages", _render_message), ""),
            "loss_spans": _loss_spans(),
        }
    )


def tokenize_examples(
    examples_df: DataFrame, codec: BytePairCodec, start_id: int, end_id: int
) -> DataFrame:
    """Tokenize each example, adding ``token_ids`` and a ``loss_mask`` with one boolean per token.

    Headers and contents are encoded separately, so no token crosses a mask boundary and only the actual message
    delimiters are encoded as ``start_id`` and ``end_id``.
    """

    def encode_texts(texts: pa.Array) -> pa.Array:
        return ragged.to_binary_array(*codec.encode(texts))

    def tokenize_batch(_: pa.Array, messages: pa.ListArray) -> pa.Array:
        headers, contents, is_target = messages.flatten().flatten()
        start, end = (
            pa.scalar(np.array(token_id, ID).tobytes(), pa.large_binary())
            for token_id in (start_id, end_id)
        )
        newline, separator = encode_texts(pa.array(["\n", ""]))
        contents = encode_texts(contents)
        joined = pc.binary_join_element_wise(
            start, encode_texts(headers), newline, contents, end, newline, separator
        )
        message_offsets, data = ragged.get_buffers(joined)
        ids = data.view(ID)
        message_offsets = message_offsets // ID.itemsize

        stops = message_offsets[1:] - 1
        starts = stops - 1 - pc.binary_length(contents).to_numpy() // ID.itemsize
        mask = ragged.interval_mask(
            starts[np.asarray(is_target)], stops[np.asarray(is_target)], len(ids)
        )
        offsets = message_offsets[
            ragged.sizes_to_offsets(messages.value_lengths().to_numpy())
        ]
        return ragged.records(
            token_ids=ragged.to_binary_array(offsets, ids),
            loss_mask=ragged.to_list_array(offsets, mask),
        )

    return_type = "token_ids binary, loss_mask array<boolean>"
    return expand_struct(
        examples_df,
        chunked_udf(tokenize_batch, return_type, F.col("text"), F.col("messages")),
    )


def _assign_parts(turns_df: DataFrame, max_turns: int) -> DataFrame:
    """Add a ``part`` index to each turn. Only conversations longer than ``max_turns`` need row numbering."""
    long_convs = scratch.stage_with_metrics(
        turns_df.groupBy("conv_id").count().filter(F.col("count") > max_turns),
        "long-conversations",
    )
    default_part = F.lit(0).cast("bigint")
    if not long_convs.row_count:
        return turns_df.withColumn("part", default_part)
    with_counts_df = look_up(
        turns_df,
        Lookup(long_convs.rows, ["conv_id"], match_nulls=True, row_count="count"),
    )
    is_long = F.col("count").isNotNull()
    numbered_df = add_row_numbers(
        with_counts_df.filter(is_long), "part", _TURN_ORDER, ["conv_id"], after=-1
    )
    split_df = numbered_df.withColumn("part", F.floor(F.col("part") / max_turns))
    return (
        with_counts_df.filter(~is_long)
        .withColumn("part", default_part)
        .unionByName(split_df)
    )


def _build_message(turn: Column) -> Column:
    """Build a message relative to the row's speaker. Names are sanitized against header and special token injection."""
    is_target = turn.role.eqNullSafe(F.col("speaker"))
    user_header = F.concat(
        F.lit("user name="), F.regexp_replace(turn.role, r"[\s<|>]", "_")
    )
    header = (
        F.when(is_target, "assistant")
        .when(turn.role == SYSTEM, SYSTEM)
        .otherwise(user_header)
    )
    return F.struct(
        header.alias("header"), turn.text.alias("content"), is_target.alias("trained")
    )


def _render_message(message: Column) -> Column:
    return F.concat(
        F.lit(START), message.header, F.lit("\n"), message.content, F.lit(END + "\n")
    )


def _loss_spans() -> Column:
    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc.length + len(START) + F.length(message.header) + 1
        stop = start + F.length(message.content) + len(END)
        extended_spans = F.array_append(
            acc.spans, F.struct(start.alias("start"), stop.alias("stop"))
        )
        spans = F.when(message.trained, extended_spans).otherwise(acc.spans)
        return F.struct((stop + 1).alias("length"), spans.alias("spans"))

    empty_spans = F.array().cast("array<struct<start: int, stop: int>>")
    return F.aggregate(
        "messages",
        F.struct(F.lit(0).alias("length"), empty_spans.alias("spans")),
        accumulate_spans,
    ).spans
