"""Read CSV files of any size from a table of binary blocks split at arbitrary byte offsets."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import encodings
from tallyhouse.operators.lookup import Lookup, look_up
from tallyhouse.sources import scratch
from tallyhouse.sources.csv_files import Delivery
from tallyhouse.sources.csv_pieces import open_segments, pin_plan, decode_chunks

BLOCKS_PER_SEGMENT = 64


def open_blocks(
    blocks: DataFrame,
    expected_columns: Collection[str],
    extra_columns: bool = False,
    blocks_per_piece: int = BLOCKS_PER_SEGMENT,
) -> Delivery:
    """Parse the ``block_bytes`` of each ``file_id``, ordered by ``block_id``, as one CSV file.

    ``load_date`` and ``file_encoding`` come from the file's first block. The bytes are shuffled once to
    co-locate adjacent blocks; a large file is split into segments that are processed in parallel.
    """
    files = blocks.groupBy(F.col("file_id").alias("file")).agg(
        F.min_by("load_date", "block_id").alias("load_date"),
        encodings.try_normalize_encoding(F.min_by("file_encoding", "block_id")).alias(
            "encoding"
        ),
        F.count("*").alias("blocks"),
    )
    files = scratch.stage(files, "block-files")

    segment_id = F.call_function(
        "div", F.col("block_id"), F.lit(blocks_per_piece)
    ).alias("piece")
    sorted_blocks = F.sort_array(
        F.collect_list(
            F.struct("block_id", F.col("block_bytes").cast("string").alias("bytes"))
        )
    )
    by_segment = blocks.filter(F.length("block_bytes") > 0).groupBy(
        F.col("file_id").alias("file"), segment_id
    )
    chunks = by_segment.agg(
        F.array_join(sorted_blocks["bytes"], "").cast("binary").alias("content")
    )
    chunks = look_up(
        chunks, Lookup(files.drop("load_date"), ["file"], "inner", row_count="blocks")
    )

    null_file_name = F.lit(None).cast("string").alias("file_name")
    file_metadata = files.select(
        "file", "load_date", F.col("file").alias("file_id"), null_file_name
    )
    return open_segments(
        file_metadata,
        decode_chunks(pin_plan(chunks.drop("blocks"))),
        expected_columns,
        extra_columns,
    )
