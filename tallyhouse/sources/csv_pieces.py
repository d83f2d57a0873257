"""Parse CSV files of any size in parallel segments, including files with multiline quoted fields.

Spark's CSV reader either splits a file and misparses such fields, or reads the whole file in one task. Here,
files are divided into segments of a few megabytes. Whether a segment starts inside a quoted field depends on all
preceding text, but a segment can only preserve, toggle or reset that state, so running aggregates resolve it.

Segments are scanned in place three times: for quote state, for validation and counts, and for records. Only
per-segment summaries and the few records that span segments are shuffled or staged.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import csv_text, encodings
from tallyhouse.operators.ordering import add_running_max, add_running_sums
from tallyhouse.sources import csv_files, scratch
from tallyhouse.sources.csv_files import Delivery
from tallyhouse.sources.parquet import WriteResult

# Files with a larger record are rejected, since a record must fit in a single task's memory.
MAX_RECORD_BYTES = 256 << 20
# Broadcast threshold for per-segment index tables, enough for several terabytes of input.
BROADCAST_BYTES = 128 << 20

_SEGMENT_KEY = ["file", "piece"]


def open_segments(
    files: DataFrame,
    segments: DataFrame,
    expected_columns: Collection[str],
    extra_columns: bool = False,
) -> Delivery:
    """Validate ``files``, uniquely keyed by ``file``, and split the valid ones into records.

    ``segments`` is keyed by ``file`` and ``piece``, which defines the order within a file. Its ``text`` holds
    complete lines, or null if decoding failed. It must return the same rows each time it is evaluated.
    """
    quote_states = _stage_index(_find_boundary_quote_states(segments), "csv-seams")
    summaries = scratch.stage(
        _summarise_segments(_split_segments(_join_index(segments, quote_states))),
        "csv-summaries",
    )
    running_counts = add_running_sums(
        summaries, ["piece"], ["file"], begun_so_far=F.col("begun")
    )
    summaries = scratch.stage(
        running_counts.withColumn("first_number", F.expr("begun_so_far - begun")),
        "csv-numbers",
    )
    spanning_records = scratch.stage(
        _assemble_spanning_records(summaries), "csv-spanning"
    )
    manifest = scratch.stage(
        _classify_files(
            files, summaries, spanning_records, expected_columns, extra_columns
        ),
        "csv-files",
    )

    valid_files = manifest.filter(F.col("status") == "ok").drop(
        "status", "data_records", "short_records"
    )
    segment_index = summaries.select(
        *_SEGMENT_KEY, "starts_inside", "ends_inside", "first_number"
    ).join(valid_files, "file")
    # posexplode_outer stops the optimizer from splitting the text again just to check for an empty array.
    contained_records = (
        _split_segments(
            _join_index(segments, _stage_index(segment_index, "csv-starts"))
        )
        .select(
            *valid_files.columns,
            "first_number",
            F.posexplode_outer("records").alias("index", "record"),
        )
        .select(
            *valid_files.columns,
            (F.col("first_number") + F.col("index")).alias("record_no"),
            "record",
        )
    )
    records = contained_records.unionByName(
        spanning_records.join(valid_files, "file")
    ).filter(F.col("record_no") > 0)
    return Delivery(
        manifest.drop("file", "layout", "extra_layout"),
        records.drop("file"),
        is_spread=True,
    )


def decode_chunks(chunks: DataFrame, read_by_line: bool = False) -> DataFrame:
    """Decode byte chunks with arbitrary boundaries into line-aligned segments for :func:`open_segments`.

    ``chunks`` has ``file``, ``piece``, the file's ``encoding`` and non-empty ``content``. Bytes after a chunk's
    last newline are carried over to the next chunk that has one, or to the file's last chunk. With
    ``read_by_line``, chunks are UTF-16 and all end in byte 0x0A; the file's final byte is dropped as padding
    if it makes the file size odd.
    """
    content, size = F.col("content"), F.col("size")
    chunk_sizes = chunks.select(
        *_SEGMENT_KEY,
        "encoding",
        F.length(content).alias("size"),
        content.substr(1, 1).alias("lead"),
    )
    chunk_sizes = scratch.stage(chunk_sizes, "chunk-sizes")
    file_metadata = chunk_sizes.groupBy("file").agg(
        encodings.resolve_charset(F.min("encoding"), F.min_by("lead", "piece")).alias(
            "charset"
        ),
        F.max("piece").alias("last_piece"),
    )
    offsets = add_running_sums(chunk_sizes, ["piece"], ["file"], end=size).join(
        file_metadata, "file"
    )
    is_last = (F.col("piece") == F.col("last_piece")).alias("is_last")
    offsets = _stage_index(
        offsets.select(
            *_SEGMENT_KEY, "charset", is_last, (F.col("end") - size).alias("start")
        ),
        "chunks",
    )

    remainder = encodings.trailing_partial_line(
        content, F.col("charset"), F.col("start"), read_by_line
    )
    remainder = F.when(F.col("is_last"), b"").otherwise(remainder)
    remainders = _join_index(chunks, offsets).select(
        *offsets.rows.columns, F.length(content).alias("size"), remainder.alias("bytes")
    )
    completes_line = size > F.length("bytes")
    trim_size = F.when(
        F.col("is_last") & read_by_line, (F.col("start") + size) % 2
    ).otherwise(F.length("bytes"))
    remainders = scratch.stage(remainders, "chunk-rests").withColumn(
        "own_size", size - trim_size
    )
    remainders = add_running_sums(
        remainders, ["piece"], ["file"], run=completes_line.cast("int")
    )
    carryovers = _concat_parts(
        remainders.withColumn("run", F.col("run") + 1), ["file", "run"]
    ).withColumnRenamed("bytes", "carry")
    segment_index = remainders.filter(completes_line).join(
        carryovers, ["file", "run"], "left"
    )
    carryover = (
        F.when(F.col("total").isNull(), b"").otherwise(F.col("carry")).alias("carry")
    )
    segment_index = _stage_index(
        segment_index.select(*_SEGMENT_KEY, "charset", "run", "own_size", carryover),
        "chunk-carries",
    )

    charset, lines = F.col("charset"), F.col("lines")
    trimmed_content = F.substr(content, F.lit(1), F.col("own_size").cast("int"))
    aligned_df = _join_index(chunks, segment_index).withColumn(
        "lines", F.concat("carry", trimmed_content)
    )
    without_bom = F.when(
        F.col("run") == 1, encodings.strip_bom(lines, charset)
    ).otherwise(lines)
    return aligned_df.withColumn("lines", without_bom).select(
        *_SEGMENT_KEY, encodings.decode_text(lines, charset).alias("text")
    )


def pin_plan(rows: DataFrame) -> DataFrame:
    """Pin the physical plan of ``rows`` so later actions reuse its input splits and shuffle, preserving lineage.

    Otherwise Spark recomputes split sizes for each action, based on the cores available at the time.
    """
    spark = rows.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(rows._jdf.rdd(), rows._jdf.schema()), spark
    )


def _stage_index(index_df: DataFrame, label: str) -> WriteResult:
    return scratch.stage_with_metrics(
        index_df, label, size=F.sum(F.octet_length(F.to_json(F.struct("*"))))
    )


def _join_index(segments: DataFrame, index: WriteResult) -> DataFrame:
    """Join each segment to its ``index`` row. Segments are shuffled only if the index is too large to broadcast."""
    can_broadcast = (index.measures["size"] or 0) <= BROADCAST_BYTES
    return segments.join(
        F.broadcast(index.rows) if can_broadcast else index.rows, _SEGMENT_KEY
    )


def _find_boundary_quote_states(segments: DataFrame) -> DataFrame:
    """Determine whether each segment's start and end fall inside a quoted field."""
    from_outside = F.col("from_outside")
    from_inside = F.col("from_inside")
    at_end = F.col("at_end")
    transitions = segments.select(
        *_SEGMENT_KEY,
        csv_text.ends_inside_quotes(F.col("text")).alias("from_outside"),
        csv_text.ends_inside_quotes(F.concat(F.lit('"'), "text")).alias("from_inside"),
    )
    boundaries = scratch.stage(transitions, "csv-quotes").withColumn(
        "at_end", F.explode(F.lit([False, True]))
    )
    sort_keys = ["piece", "at_end"]
    toggles_df = add_running_sums(
        boundaries,
        sort_keys,
        ["file"],
        flips=(at_end & from_outside & ~from_inside).cast("int"),
    )
    # The quote state at a boundary is the state at the last reset, with all later toggles applied.
    reset_state = F.struct(
        "piece", (from_outside.cast("int") - F.col("flips")).alias("state")
    )
    states_df = add_running_max(
        toggles_df,
        sort_keys,
        ["file"],
        forced=F.when(at_end & (from_outside == from_inside), reset_state),
    )
    starts_inside = (
        F.pmod(F.coalesce("forced.state", F.lit(0)) + F.col("flips"), 2) == 1
    )
    ends_inside = F.when(starts_inside, from_inside).otherwise(from_outside)
    return states_df.filter(~at_end).select(
        *_SEGMENT_KEY,
        starts_inside.alias("starts_inside"),
        ends_inside.alias("ends_inside"),
    )


def _split_segments(segments: DataFrame) -> DataFrame:
    """Split each segment into ``parts``, and add the parts that do not span segments as ``records``."""
    skip_first, skip_last = (
        F.col(name).cast("int") for name in ("starts_inside", "ends_inside")
    )
    parts = csv_text.split_records(F.concat(F.repeat(F.lit('"'), skip_first), "text"))
    records = F.slice(
        "parts",
        skip_first + 1,
        F.greatest(F.array_size("parts") - skip_first - skip_last, F.lit(0)),
    )
    return segments.withColumn("parts", parts).withColumn("records", records)


def _summarise_segments(split_df: DataFrame) -> DataFrame:
    """Summarise each segment: records started (``begun``), ``widths`` of complete records, and partial records."""
    started_count = F.array_size("parts") - F.col("starts_inside").cast("int")
    return split_df.withColumn(
        "counts", F.transform("records", csv_text.count_fields)
    ).select(
        *_SEGMENT_KEY,
        "starts_inside",
        "ends_inside",
        started_count.alias("begun"),
        F.get("records", 0).alias("first_record"),
        csv_files.tally(F.col("counts")).alias("widths"),
        F.when(F.col("starts_inside"), F.substr(F.get("parts", 0), F.lit(2))).alias(
            "head"
        ),
        F.when(
            F.col("ends_inside") & (started_count > 0), F.element_at("parts", -1)
        ).alias("tail"),
    )


def _assemble_spanning_records(summaries: DataFrame) -> DataFrame:
    """Reassemble records that span multiple segments. Records over ``MAX_RECORD_BYTES`` are null."""
    heads = summaries.select(
        *_SEGMENT_KEY,
        (F.col("first_number") - 1).alias("record_no"),
        F.col("head").alias("bytes"),
    )
    tails = summaries.select(*_SEGMENT_KEY, F.col("begun_so_far") - 1, "tail")
    parts = (
        heads.union(tails)
        .dropna(subset="bytes")
        .withColumn("bytes", F.col("bytes").cast("binary"))
    )
    record = F.col("bytes").cast("string").alias("record")
    return _concat_parts(parts, ["file", "record_no"]).select(
        "file", "record_no", record
    )


def _concat_parts(parts: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Concatenate each group's ``bytes`` in segment order and compute their ``total`` size.

    Groups over ``MAX_RECORD_BYTES`` are never collected and get null ``bytes``.
    """
    group_sizes = parts.groupBy(*group_keys).agg(
        F.sum(F.length("bytes")).alias("total")
    )
    within_limit_df = parts.join(
        group_sizes.filter(F.col("total") <= MAX_RECORD_BYTES),
        list(group_keys),
        "left_semi",
    )
    sorted_parts = F.sort_array(
        F.collect_list(F.struct("piece", F.col("bytes").cast("string").alias("bytes")))
    )["bytes"]
    concatenated_df = within_limit_df.groupBy(*group_keys).agg(
        F.array_join(sorted_parts, "").cast("binary").alias("bytes")
    )
    return group_sizes.join(concatenated_df, list(group_keys), "left")


def _classify_files(
    files: DataFrame,
    summaries: DataFrame,
    spanning_records: DataFrame,
    expected_columns: Collection[str],
    extra_columns: bool,
) -> DataFrame:
    field_count = F.coalesce(csv_text.count_fields(F.col("record")), F.lit(2**31 - 1))
    spanning_summaries = spanning_records.select(
        "file", "record_no", "record", csv_files.tally(F.array(field_count))
    )
    spanning_summaries = spanning_summaries.toDF(
        "file", "first_number", "first_record", "widths"
    )
    all_summaries = summaries.unionByName(spanning_summaries, allowMissingColumns=True)
    file_summaries = all_summaries.groupBy("file").agg(
        csv_files.parse_header(
            F.max(F.when(F.col("first_number") == 0, F.col("first_record")))
        ).alias("header"),
        F.bool_or(F.col("widths").isNull()).alias("undecodable"),
        F.max_by("ends_inside", "piece").alias("open_quote"),
    )
    width_counts = (
        all_summaries.select("file", F.inline("widths"))
        .groupBy("file", "width")
        .agg(F.sum("count").alias("count"))
    )
    width_histograms = width_counts.groupBy("file").agg(
        F.collect_list(F.struct("width", "count")).alias("widths")
    )
    enriched_df = files.join(file_summaries, "file", "left").join(
        width_histograms, "file", "left"
    )
    return csv_files.add_file_status(enriched_df, expected_columns, extra_columns).drop(
        "header", "undecodable", "open_quote", "widths"
    )
