"""Test that jobs whose lookup joins shuffle do not write one file per task and load date."""

from collections import Counter

import pytest

from tallyhouse.incremental.queries import (
    fact_incremental_append,
    invoice_restatement_merge,
)
from tallyhouse.plans.queries import fact_invoice_build
from tallyhouse.quality.queries import quality_issue_log
from tallyhouse.sources import parquet
from tests.support import settings


@pytest.mark.parametrize(
    "query",
    [
        fact_invoice_build,
        fact_incremental_append,
        invoice_restatement_merge,
        quality_issue_log,
    ],
)
def test_files_per_load_date_do_not_grow_with_shuffle_partitions(
    spark, as_on_a_cluster, sample_data, tmp_path, monkeypatch, query
):
    monkeypatch.setattr(parquet, "_WRITERS_PER_PARTITION", 2)
    for num_partitions in ("16", "64"):
        with settings(spark, {"spark.sql.shuffle.partitions": num_partitions}):
            query(spark, str(sample_data / "sf0.001"), str(tmp_path / num_partitions))
        file_counts = Counter(
            path.parent
            for path in (tmp_path / num_partitions).rglob("load_date=*/*.parquet")
        )
        assert max(file_counts.values()) == 2
