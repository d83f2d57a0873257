"""Helpers for running NumPy and Arrow code inside Spark tasks, on chunks of bounded size."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm import ragged
from tallyhouse.sources import filesystem, scratch

Columns = Mapping[str, np.ndarray | pa.Array]

# Intermediate arrays use tens of times a chunk's size in memory. A text is never split to fit a chunk.
_CHUNK_BYTES = 2 << 20
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def chunked_udf(
    kernel: Callable[..., pa.Array], return_type: str, *columns: Column
) -> Column:
    """Apply ``kernel`` to ``columns`` as an Arrow UDF, chunked by the byte size of the first column."""

    def run(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_chunks(batch if isinstance(batch, tuple) else (batch,)):
                yield kernel(*chunk)

    _configure_session(SparkSession.active())
    # Mark the UDF nondeterministic, or the optimizer inlines it into filters on its result and evaluates it twice.
    return F.arrow_udf(run, return_type).asNondeterministic()(*columns)


def map_partitions(
    df: DataFrame,
    kernel: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``kernel`` to each partition's record batches and cast the named arrays it yields to ``schema``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches):
        for columns in kernel(batches):
            yield from pa.table(dict(columns)).select(arrow_schema.names).cast(
                arrow_schema
            ).to_batches()

    _configure_session(df.sparkSession)
    return df.mapInArrow(run, schema)


def map_chunks(df: DataFrame, kernel: Callable[..., Columns], schema: str) -> DataFrame:
    """Apply ``kernel`` to the columns of ``df``, chunked by the byte size of the first column."""

    def run(batches):
        return (
            kernel(*chunk) for batch in batches for chunk in iter_chunks(batch.columns)
        )

    return map_partitions(
        df.toDF(*(f"column_{index}" for index in range(len(df.columns)))), run, schema
    )


def iter_chunks(
    columns: Sequence[pa.Array], target_bytes: int = _CHUNK_BYTES
) -> Iterator[list[pa.Array]]:
    """Yield slices of ``columns`` with about ``target_bytes`` in the first, which must be non-null string or binary."""
    for chunk in ragged.chunks(pc.binary_length(columns[0]).to_numpy(), target_bytes):
        yield [column[chunk] for column in columns]


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete each step's shuffle files as soon as it ends. Use around steps that stage their results."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _configure_session(spark: SparkSession) -> None:
    """Set the Arrow batch size, unless already configured, and distribute this library to the executors.

    Batches are limited to a few chunks because each one is copied off-heap.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, int(3.9 * _CHUNK_BYTES))
    _distribute_library(spark.sparkContext)


@cache
def _distribute_library(context: SparkContext) -> None:
    """Zip this library and ship it to the executors, unless they already have it as a submitted archive."""
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    spark = SparkSession.active()
    path = f"{scratch.get_application_root(spark)}/library-{uuid.uuid4().hex}.zip"
    filesystem.create_private_file(spark, path, buffer.getvalue())
    fs, hadoop_path = filesystem.resolve_hadoop_path(spark, path)
    context.addPyFile(fs.makeQualified(hadoop_path).toString())
