"""Pack tokenised documents into training sequences with little padding and no unnecessary truncation.

Only documents longer than a sequence are split (Ding et al., "Fewer Truncations Improve Language Modeling", 2024).
The packing plan is computed once for the whole corpus from its length histogram. Each piece is then assigned to
a slot in the plan by its rank, so tasks can process their pieces independently.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.errors import ConfigError, DataQualityError
from tallyhouse.llm import ragged
from tallyhouse.llm.bpe import BytePairCodec
from tallyhouse.llm.documents import text_of, restore_input_columns
from tallyhouse.llm.packing_plan import Configuration, plan_sequences
from tallyhouse.llm.tasks import chunked_udf
from tallyhouse.operators.ordering import add_row_numbers
from tallyhouse.session import create_small_df
from tallyhouse.sources import scratch

_PIECES_SCHEMA = (
    "array<struct<piece: int, start: bigint, length: bigint, token_ids: binary>>"
)
_SLOTS_SCHEMA = "length bigint, first_rank bigint, last_rank bigint, per_sequence int, first_sequence bigint, first_offset int"


def tokenize_and_split(
    docs: DataFrame, codec: BytePairCodec, end_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Tokenise each text, append ``end_id``, and split it into pieces of at most ``sequence_length`` tokens.

    Only a document's first piece can be shorter than ``sequence_length``. Returns ``doc_id``, the zero-based
    ``piece`` index, its ``start`` token offset in the document, ``length`` and ``token_ids``; other columns are dropped.
    A null or empty text yields one piece containing only ``end_id``. Rows are processed independently, even
    with duplicate or null ids. Empty input returns no rows.
    """
    if sequence_length < 1:
        raise ConfigError("a sequence needs room for at least one token")

    def tokenize_batch(texts: pa.Array) -> pa.Array:
        offsets, token_ids = codec.encode(texts)
        full_piece_counts, remainders = np.divmod(np.diff(offsets), sequence_length)
        piece_indices = ragged.concat_ranges(0, full_piece_counts + 1)
        first_lengths = np.repeat(remainders + 1, full_piece_counts + 1)
        lengths = np.where(piece_indices > 0, sequence_length, first_lengths)
        packed_ids = ragged.to_binary_array(
            ragged.sizes_to_offsets(lengths), np.insert(token_ids, offsets[1:], end_id)
        )
        starts = first_lengths + piece_indices * sequence_length - lengths
        pieces = ragged.records(
            piece=piece_indices, start=starts, length=lengths, token_ids=packed_ids
        )
        return ragged.to_list_array(
            ragged.sizes_to_offsets(full_piece_counts + 1), pieces
        )

    return docs.select(
        "doc_id", chunked_udf(tokenize_batch, _PIECES_SCHEMA, text_of()).alias("cut")
    ).select("doc_id", F.inline("cut"))


def assign_sequences(pieces: DataFrame, sequence_length: int = 2048) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` within that sequence, leaving no gaps.

    Pieces of equal ``length`` are ordered by ``doc_id`` and ``piece``, so the packing is deterministic; pieces
    that tie on all three still get separate slots. Additional columns are carried through one shuffle.
    Empty input returns no rows. Raises :class:`DataQualityError` if any ``length`` is null or out of range.
    """
    length = F.col("length")
    with_length = pieces.select(F.struct("*").alias("row"), length.cast("bigint"))
    invalid_count = F.count_if(length.isNull() | ~length.between(1, sequence_length))
    staged = scratch.stage_with_metrics(with_length, "pieces", unfit=invalid_count)
    if staged.measures["unfit"]:
        raise DataQualityError(
            f"{staged.measures['unfit']} pieces do not have 1 to {sequence_length} tokens"
        )

    histogram = np.zeros(sequence_length + 1, np.int64)
    for piece_length, count in staged.rows.groupBy("length").count().collect():
        histogram[piece_length] = count
    slots = create_small_df(
        pieces.sparkSession,
        _build_slots(plan_sequences(histogram), histogram),
        _SLOTS_SCHEMA,
    )

    # The slots are safe to broadcast: configurations per length are bounded regardless of the piece count.
    ranked = add_row_numbers(
        staged.rows, "rank", ["length", "row.doc_id", "row.piece"], after=-1
    )
    rank = F.col("rank")
    assigned = ranked.join(F.broadcast(slots), "length").filter(
        rank.between(F.col("first_rank"), F.col("last_rank"))
    )
    return restore_input_columns(
        assigned,
        sequence_id=F.expr("first_sequence + (rank - first_rank) div per_sequence"),
        offset=F.expr("first_offset + (rank - first_rank) % per_sequence * length"),
    )


def assemble_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``token_ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "token_ids")))
    return (
        assigned_pieces.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.token_ids",
                F.lit(b""),
                lambda acc, piece_tokens: F.concat(acc, piece_tokens),
            ).alias("token_ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _build_slots(plan: Counter[Configuration], histogram: np.ndarray) -> list[tuple]:
    """Return the range of piece ranks and the starting position for each length in each configuration."""
    next_rank = ragged.sizes_to_offsets(histogram).tolist()
    slots, sequence_id = [], 0
    for configuration, sequence_count in sorted(plan.items()):
        offset = 0
        for length, per_sequence in Counter(reversed(configuration)).items():
            first_rank, next_rank[length] = (
                next_rank[length],
                next_rank[length] + sequence_count * per_sequence,
            )
            slots.append(
                (
                    length,
                    first_rank,
                    next_rank[length] - 1,
                    per_sequence,
                    sequence_id,
                    offset,
                )
            )
            offset += length * per_sequence
        sequence_id += sequence_count
    return slots
