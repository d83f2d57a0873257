"""Tests for snapshots, published tables and scratch storage."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyhouse.errors import ConfigError, DataQualityError, MissingDataError
from tallyhouse.operators.checks import unique_key_audit
from tallyhouse.session import run_concurrently
from tallyhouse.sources import scratch
from tallyhouse.sources.published import Table, TableGroup
from tallyhouse.sources.snapshots import SnapshotTable
from tests.support import (
    APR,
    FEB,
    JAN,
    MAR,
    assert_same_rows,
    bronze,
    get_file_mtimes,
    collect_tuples,
)


@pytest.fixture
def snapshots(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    table.write(
        bronze(
            spark,
            {"load_date": JAN},
            {"load_date": FEB},
            {"load_date": FEB},
            {"load_date": MAR},
        )
    )
    return table


def test_rerun_overwrites_only_target_snapshot(spark, snapshots, tmp_path):
    other_mtimes = [
        get_file_mtimes(tmp_path / f"load_date={day}") for day in (JAN, MAR)
    ]
    snapshots.rerun(FEB, bronze(spark, {"line_id": 9}))
    assert_same_rows(
        snapshots.inventory("line_id"), [(JAN, 1, 1, 1), (FEB, 1, 9, 9), (MAR, 1, 4, 4)]
    )
    assert other_mtimes == [
        get_file_mtimes(tmp_path / f"load_date={day}") for day in (JAN, MAR)
    ]


def test_emptied_snapshot_preserves_schema(spark, snapshots):
    snapshots.rerun(JAN, bronze(spark))
    assert snapshots.read([JAN]).isEmpty()
    assert snapshots.read([JAN]).schema == snapshots.read([FEB]).schema
    assert snapshots.read().count() == 3


def test_failed_rerun_preserves_existing_snapshot(spark, snapshots):
    failing_df = snapshots.read([JAN]).withColumn(
        "invoice", F.raise_error(F.lit("disk full")).cast("string")
    )
    with pytest.raises(PySparkException):
        snapshots.rerun(FEB, failing_df)
    assert snapshots.read([FEB]).count() == 2


def test_reading_missing_snapshot_raises(spark, snapshots, tmp_path):
    with pytest.raises(MissingDataError, match=str(APR)):
        snapshots.read([JAN, APR])
    with pytest.raises(MissingDataError):
        SnapshotTable(spark, str(tmp_path / "absent")).read()


def test_table_can_be_overwritten_from_itself_with_bounded_storage(spark, tmp_path):
    unrelated_file = tmp_path / "notes.txt"
    unrelated_file.write_text("not ours")
    table = Table(spark, str(tmp_path)).seeded(spark.range(1))
    for _ in range(5):
        table.replace(table.read().select((F.col("id") + 1).alias("id")))
    assert collect_tuples(spark.read.parquet(table.location())) == [(5,)]
    assert len(list(tmp_path.glob("slot_*"))) == 3
    assert unrelated_file.exists()


def test_failed_audit_publishes_nothing(spark, tmp_path):
    table = Table(spark, str(tmp_path)).seeded(spark.range(1))
    with pytest.raises(DataQualityError):
        table.replace(
            spark.range(2).union(spark.range(2)), unique_key_audit("numbers", "id")
        )
    assert collect_tuples(table.read()) == [(0,)]


def test_crash_between_writes_leaves_table_group_unchanged(spark, tmp_path):
    group = TableGroup(spark, str(tmp_path))
    with pytest.raises(MissingDataError):
        group.read("a")
    with group.replacing() as transaction:
        transaction.write("a", spark.range(1))
        transaction.write("b", spark.range(1))
    with pytest.raises(KeyboardInterrupt), group.replacing() as transaction:
        transaction.write("a", spark.range(5))
        raise KeyboardInterrupt
    assert [df.count() for df in group.read_together("a", "b")] == [1, 1]


def test_scratch_scope_removes_only_its_own_staged_data(spark):
    def get_staging_dir(df):
        return Path(urlparse(df.inputFiles()[0]).path).parent

    outer_dir = get_staging_dir(scratch.stage(spark.range(1), "outer"))
    with scratch.scope():
        (inner_dir,) = run_concurrently(
            spark, lambda: get_staging_dir(scratch.stage(spark.range(1), "inner"))
        )
        assert inner_dir.is_relative_to(urlparse(scratch.shared_root(spark)).path)
    assert outer_dir.exists()
    assert not inner_dir.exists()


def test_cluster_requires_shared_directory_config():
    def make_cluster_session(conf):
        return SimpleNamespace(
            conf=conf,
            sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        )

    assert (
        scratch.shared_root(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(ConfigError, match="spark.checkpoint.dir"):
        scratch.shared_root(make_cluster_session({}))
