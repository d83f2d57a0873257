"""Intermediate tables in the cluster's shared folder, ``spark.checkpoint.dir``.

Staging a DataFrame there cuts its lineage, survives the loss of any executor, and gives the optimizer
its true size. Staged tables last until the enclosing :func:`scope` ends; outside a scope they are kept,
since the caller may still hold lazy results that read them.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession

from tallyhouse.errors import ConfigError
from tallyhouse.sources import filesystem
from tallyhouse.sources.parquet import WriteResult, write_folder

_current_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ConfigError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return sc.getCheckpointDir()


def get_application_root(spark: SparkSession) -> str:
    """Return this application's own subdirectory, since concurrent applications may share the root."""
    return f"{shared_root(spark)}/tallyhouse/{spark.sparkContext.applicationId}"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path, registering it for cleanup if a scope is active."""
    path = f"{get_application_root(spark)}/{label}-{uuid.uuid4().hex}"
    if (cleanup_stack := _current_scope.get()) is not None:
        fs, hadoop_path = filesystem.resolve_hadoop_path(spark, path)
        cleanup_stack.callback(fs.delete, hadoop_path, True)
    return path


@contextmanager
def scope() -> Iterator[None]:
    """On exit, delete the paths allocated by :func:`new_scratch_path` in this scope. Also works as a decorator."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_current_scope.reset, _current_scope.set(cleanup_stack))
        yield


def stage_with_metrics(rows: DataFrame, label: str, **metrics: Column) -> WriteResult:
    """Materialize ``rows`` to a scratch table, collecting the row count and ``metrics`` during the write."""
    return write_folder(rows, new_scratch_path(rows.sparkSession, label), **metrics)


def stage(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` to a scratch table and read it back."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, label)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
