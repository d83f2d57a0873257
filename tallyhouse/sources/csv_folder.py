"""Read CSV files of any size from a file system by input split, without shuffling or copying their text."""

from __future__ import annotations

from collections.abc import Collection, Iterator
from datetime import date
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions import encodings
from tallyhouse.operators.ordering import add_row_numbers
from tallyhouse.sources.csv_files import DEFAULT_ENCODING, Delivery
from tallyhouse.sources.csv_pieces import open_segments, pin_plan, decode_chunks
from tallyhouse.sources.tables import required_source

SEGMENT_BYTES = 4 << 20


def open_folder(
    spark: SparkSession,
    path: str | list[str],
    load_date: date | None,
    expected_columns: Collection[str],
    encoding: str = DEFAULT_ENCODING,
    piece_bytes: int = SEGMENT_BYTES,
    extra_columns: bool = False,
) -> Delivery:
    """Read files, directories or globs as the delivery for ``load_date``. ``file_id`` is assigned in path order."""
    with required_source(str(path)):
        lines = spark.read.text(path, lineSep="\n")
    charset = encodings.normalize_encoding(encoding)
    chunks = pin_plan(_read_chunks(lines, piece_bytes))
    if charset == "utf-16":
        # In UTF-16, the newline byte can also appear as either byte of another character.
        segments = decode_chunks(
            chunks.withColumn("encoding", F.lit(charset)), read_by_line=True
        )
    else:
        segments = chunks.select(
            "file",
            "piece",
            encodings.decode_as(F.col("content"), charset).alias("text"),
        )
    files = _list_input_files(lines).withColumns(
        {"file_name": F.col("file"), "load_date": F.lit(load_date).cast("date")}
    )
    return open_segments(
        add_row_numbers(files, "file_id", ["file"]),
        segments,
        expected_columns,
        extra_columns,
    )


def _normalize_file_uri(uri_column: str) -> Column:
    """Normalize URIs without a host, since Spark's file listing and scan may use either one slash or three."""
    return F.regexp_replace(uri_column, r"\A(\w+):///", "$1:/").alias("file")


def _list_input_files(lines: DataFrame) -> DataFrame:
    """List the input files of ``lines`` from Spark's file index, since the scan yields no rows for empty files."""
    spark = lines.sparkSession
    jvm = lines.sparkSession._jvm
    uris = jvm.scala.Predef.genericWrapArray(lines._jdf.inputFiles()).toSeq()
    uri_dataset = spark._jsparkSession.createDataset(
        uris, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(uri_dataset.toDF(), spark).select(_normalize_file_uri("value"))


def _read_chunks(lines: DataFrame, piece_bytes: int) -> DataFrame:
    """Concatenate each input split's lines, newline-terminated, into ``content`` chunks.

    Uses ``mapInArrow`` because an aggregation would shuffle the lines. The helpers are nested so that they are
    serialized with the tasks and executors do not need this package installed.
    """

    def slice_by_split(batch: pa.RecordBatch) -> Iterator[tuple[tuple, pa.Array]]:
        files, offsets, texts = batch.columns
        is_boundary = pc.or_(
            pc.not_equal(files[1:], files[:-1]), pc.not_equal(offsets[1:], offsets[:-1])
        )
        for start, stop in pairwise([0, *np.flatnonzero(is_boundary) + 1, len(batch)]):
            yield (files[start].as_py(), offsets[start].as_py()), texts[start:stop]

    def slice_by_chunk(line_arrays: Iterator[pa.Array]) -> Iterator[tuple[int, bytes]]:
        """Assign lines to chunks by their end offset in the split, regardless of Arrow batch boundaries."""
        offset = 0
        for texts in line_arrays:
            end_offsets = offset + np.cumsum(
                pc.binary_length(texts).to_numpy() + 1, dtype=np.int64
            )
            chunk_ids, start_indices = np.unique(
                (end_offsets - 1) // piece_bytes, return_index=True
            )
            for chunk_id, chunk_lines in zip(
                chunk_ids,
                np.split(texts.to_numpy(zero_copy_only=False), start_indices[1:]),
                strict=True,
            ):
                yield chunk_id, b"\n".join(chunk_lines) + b"\n"
            offset = end_offsets[-1]

    def concat_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (file, split_offset), slices in groupby(
            chain.from_iterable(map(slice_by_split, batches)), itemgetter(0)
        ):
            for chunk_id, fragments in groupby(
                slice_by_chunk(texts for _, texts in slices), itemgetter(0)
            ):
                content = b"".join(fragment for _, fragment in fragments)
                yield pa.record_batch(
                    {
                        "file": [file],
                        "start": [split_offset],
                        "run": [chunk_id],
                        "content": [content],
                    }
                )

    split_offset = F.col("_metadata.file_block_start").alias("start")
    lines_with_offsets = lines.select(
        F.col("_metadata.file_path").alias("file"),
        split_offset,
        F.col("value").cast("binary"),
    )
    chunks = lines_with_offsets.mapInArrow(
        concat_lines, "file string, start bigint, run bigint, content binary"
    )
    return chunks.select(
        _normalize_file_uri("file"), F.struct("start", "run").alias("piece"), "content"
    )
