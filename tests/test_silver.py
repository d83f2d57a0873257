"""Tests for the silver layer jobs: cleaning, backfills, the quality log and personal data tokenization."""

import pytest
from pyspark.sql import functions as F

from tallyhouse.config import CleaningRules
from tallyhouse.errors import ConfigError, MissingDataError
from tallyhouse.plans import backfill, cleaning, privacy
from tallyhouse.plans.backfill import Backfill
from tallyhouse.plans.cleaning import (
    deduplicate_and_classify,
    clean_lines,
    clean_snapshots,
    quality_report,
)
from tallyhouse.plans.queries import personal_data_split
from tallyhouse.quality.losses import log_dropped_lines
from tallyhouse.session import cached
from tallyhouse.sources import scratch
from tallyhouse.sources.published import Table
from tallyhouse.sources.snapshots import SnapshotTable, collect_load_dates
from tallyhouse.sources.tables import InputTables
from tests.support import (
    APR,
    FEB,
    JAN,
    MAR,
    assert_same_rows,
    bronze,
    get_file_mtimes,
    get_physical_plan,
    collect_tuples,
    count_rows_read,
    silver,
    write_tables,
)

# Dummy secrets for testing only.
SECRET = b"made-up secret"
OTHER_SECRET = b"another made-up secret"


def test_cleaning_missing_snapshot_writes_nothing(spark, tmp_path):
    target = SnapshotTable(spark, str(tmp_path))
    with pytest.raises(MissingDataError, match=str(FEB)):
        clean_snapshots(bronze(spark, {}), target, [JAN, FEB])
    assert target.load_dates() == []


def test_rerun_with_no_valid_lines_empties_only_target_snapshot(spark, tmp_path):
    target = SnapshotTable(spark, str(tmp_path))
    clean_snapshots(bronze(spark, {}, {"load_date": FEB}), target, [JAN, FEB])
    clean_snapshots(
        bronze(spark, {"price": "0"}, {"load_date": FEB, "price": "0"}), target, [FEB]
    )
    assert_same_rows(
        target.inventory("line_id"), [(JAN, 1, 1, 1), (FEB, 0, None, None)]
    )


def test_corrected_load_clears_its_quality_log(spark, tmp_path):
    target = SnapshotTable(spark, str(tmp_path))
    log_dropped_lines(
        bronze(spark, {"price": "ask"}, {"load_date": FEB, "invoice": ""}), target
    )
    log_dropped_lines(bronze(spark, {}), target)
    assert collect_tuples(target.read().select("load_date", "rule")) == [
        (FEB, "missing_invoice")
    ]


def test_backfill_resumes_after_interruption(spark, odd_dir, tmp_path, monkeypatch):
    bronze_df = InputTables(spark, odd_dir).bronze
    first, second, *remaining_dates = collect_load_dates(bronze_df)
    target = SnapshotTable(spark, f"{tmp_path}/silver")

    def interrupt_second_step(source_df, table, load_dates, rules):
        if first in load_dates:
            return clean_snapshots(source_df, table, load_dates, rules)
        table.rerun(load_dates[0], clean_lines(source_df).limit(1))
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(backfill, "clean_snapshots", interrupt_second_step)
        Backfill(target, f"{tmp_path}/progress").run(bronze_df, dates_per_step=2)
    completed_mtimes = [
        get_file_mtimes(tmp_path / "silver" / f"load_date={day}")
        for day in (first, second)
    ]

    resumed_job = Backfill(target, f"{tmp_path}/progress")
    assert resumed_job.run(bronze_df) == remaining_dates
    assert completed_mtimes == [
        get_file_mtimes(tmp_path / "silver" / f"load_date={day}")
        for day in (first, second)
    ]
    assert_same_rows(target.read().select(*bronze_df.columns), clean_lines(bronze_df))
    run_by_date = dict(
        resumed_job.summary().select("load_date", "completed_in_run").collect()
    )
    assert run_by_date == {first: 1, second: 1, **dict.fromkeys(remaining_dates, 2)}

    all_mtimes = get_file_mtimes(tmp_path / "silver")
    assert resumed_job.run(bronze_df) == []
    assert all_mtimes == get_file_mtimes(tmp_path / "silver")


def test_backfill_counts_backlog_once_and_skips_completed_loads(spark, tmp_path):
    source = SnapshotTable(spark, f"{tmp_path}/bronze")
    load_size = 500
    job = Backfill(SnapshotTable(spark, f"{tmp_path}/silver"), f"{tmp_path}/progress")
    for days in ([JAN, MAR], [FEB], []):
        source.write(
            bronze(
                spark,
                *(
                    {"load_date": day, "invoice": str(n)}
                    for day in days
                    for n in range(load_size)
                ),
            )
        )
        assert count_rows_read(
            spark, lambda: job.run(source.read(), dates_per_step=1)
        ) // load_size == 2 * len(days)
    assert_same_rows(
        job.completed(), [(JAN, 1, load_size), (FEB, 2, load_size), (MAR, 1, load_size)]
    )


def test_backfill_records_loads_with_edge_case_lines(spark, tmp_path):
    # Synthetic edge cases: a duplicate line, a line with null fields, and a load with no valid lines.
    null_fields = dict.fromkeys(["stock_code", "description", "customer_id", "country"])
    bronze_df = bronze(
        spark, {}, {"line_id": 1}, null_fields, {"load_date": APR, "invoice": None}
    )
    job = Backfill(SnapshotTable(spark, f"{tmp_path}/silver"), f"{tmp_path}/progress")
    assert job.run(bronze(spark)) == []
    assert job.run(bronze_df) == [JAN, APR]
    assert_same_rows(job.summary(), [(JAN, 2, 3, 2, 4.0), (APR, 2, 1, 0, 0.0)])
    with pytest.raises(MissingDataError):
        job.run(bronze(spark, {"load_date": None}))


def test_personal_data_split_round_trips(spark, odd_dir, tmp_path):
    shareable_df = personal_data_split(spark, odd_dir, str(tmp_path))
    token_map_df = Table(spark, f"{tmp_path}/personal_data").read()

    assert "customer_id" not in spark.read.parquet(f"{tmp_path}/shareable").columns
    assert_same_rows(
        privacy.restore_personal_data(shareable_df, token_map_df),
        InputTables(spark, odd_dir).silver,
    )
    assert_same_rows(personal_data_split(spark, odd_dir), shareable_df)


def test_tokens_depend_on_secret_and_mappings_persist_across_loads(spark, tmp_path):
    def tokenize(subdir, secret, *lines):
        tables = SnapshotTable(spark, f"{tmp_path}/{subdir}/shared"), Table(
            spark, f"{tmp_path}/{subdir}/links"
        )
        shareable_df = privacy.split_personal_data(
            silver(spark, *lines), secret, *tables
        )
        return [row.customer_token for row in shareable_df.orderBy("line_id").collect()]

    jan_tokens = tokenize("a", SECRET, {}, {"customer_id": "C2"}, {"customer_id": None})
    assert jan_tokens[2] is None
    assert tokenize("a", SECRET, {"load_date": FEB}) == jan_tokens[:1]
    assert tokenize("b", OTHER_SECRET, {}) != jan_tokens[:1]
    assert_same_rows(
        Table(spark, f"{tmp_path}/a/links").read(),
        [(jan_tokens[0], "C1"), (jan_tokens[1], "C2")],
    )


def test_configured_secret_overrides_generated_secret(spark, tmp_path):
    session = spark.newSession()
    assert len(privacy.get_or_create_secret(session, str(tmp_path))) == 32
    session.conf.set(privacy.SECRET_SETTING, SECRET.decode())
    assert privacy.get_or_create_secret(session, str(tmp_path)) == SECRET


def test_customer_token_is_stable_across_scratch_directories(
    spark, tmp_path, monkeypatch
):
    for day in (JAN, FEB):
        monkeypatch.setattr(
            scratch, "shared_root", lambda _, day=day: f"{tmp_path}/scratch-{day}"
        )
        data_dir = write_tables(
            tmp_path / str(day),
            silver_lines=collect_tuples(silver(spark, {"load_date": day})),
        )
        personal_data_split(spark, data_dir, f"{tmp_path}/split")
    assert (
        SnapshotTable(spark, f"{tmp_path}/split/shareable")
        .read()
        .select("customer_token")
        .distinct()
        .count()
        == 1
    )

    mtimes_before = get_file_mtimes(tmp_path / "split")
    with pytest.raises(ConfigError, match="secret"):
        personal_data_split(spark, data_dir, f"{tmp_path}/split", secret=SECRET)
    assert get_file_mtimes(tmp_path / "split") == mtimes_before
    assert (
        "country_token"
        in personal_data_split(spark, data_dir, column="country", secret=SECRET).columns
    )


def test_large_loads_are_cleaned_sequentially_with_one_shuffle_each(
    spark, as_on_a_cluster, tmp_path, monkeypatch
):
    days = [JAN.replace(day=day) for day in range(1, 5)]
    bronze_df = bronze(
        spark,
        *(
            {"load_date": day, "invoice": str(n // 2)}
            for n in range(32)
            for day in days
        ),
    )
    cache_calls = []

    def spy_on_cached(df):
        cache_calls.append(
            (collect_load_dates(df), get_physical_plan(df).count("Exchange"))
        )
        return cached(df)

    monkeypatch.setattr(cleaning, "LINES_PER_STEP", 40)
    monkeypatch.setattr(cleaning, "_LINES_PER_WRITER", 10)
    monkeypatch.setattr(cleaning, "cached", spy_on_cached)
    interleaved_df = scratch.stage(bronze_df.repartitionByRange(8, "line_id"), "mixed")
    assert_same_rows(
        clean_snapshots(interleaved_df, SnapshotTable(spark, str(tmp_path))).lines,
        clean_lines(bronze_df),
    )
    assert cache_calls == [([day], 1) for day in days]


def test_small_loads_share_one_shuffle_and_write_one_file_each(
    spark, as_on_a_cluster, tmp_path, monkeypatch
):
    days = [JAN.replace(day=day) for day in range(1, 5)]
    bronze_df = bronze(
        spark,
        *(
            {"load_date": day, "invoice": str(n // 2)}
            for day in days
            for n in range(32)
        ),
    )
    shuffle_counts = []

    def spy_on_cached(df):
        shuffle_counts.append(get_physical_plan(df).count("Exchange"))
        return cached(df)

    monkeypatch.setattr(cleaning, "_LINES_PER_WRITER", 32)
    monkeypatch.setattr(cleaning, "cached", spy_on_cached)
    cleaned = clean_snapshots(bronze_df, SnapshotTable(spark, str(tmp_path)))
    assert_same_rows(cleaned.lines, clean_lines(bronze_df))
    assert [(row.load_date, row.duplicates_removed) for row in cleaned.report] == [
        (day, 16) for day in days
    ]
    assert shuffle_counts == [1]
    assert len(cleaned.lines.inputFiles()) == len(days)


def test_large_loads_reuse_one_shuffle_for_report_and_write(
    spark, as_on_a_cluster, tmp_path, monkeypatch
):
    sizes = {JAN: 300, FEB: 150, MAR: 30}
    bronze_df = bronze(
        spark,
        *(
            {"load_date": day, "invoice": str(n // 2)}
            for day in sizes
            for n in range(sizes[day])
        ),
    )
    reports = []

    def spy_on_quality_report(*args):
        reports.append(quality_report(*args))
        return reports[-1]

    monkeypatch.setattr(cleaning, "_LINES_PER_WRITER", 100)
    monkeypatch.setattr(cleaning, "quality_report", spy_on_quality_report)
    assert_same_rows(
        clean_snapshots(bronze_df, SnapshotTable(spark, str(tmp_path))).lines,
        clean_lines(bronze_df),
    )
    assert [
        len(list(tmp_path.glob(f"load_date={day}/*.parquet"))) for day in sizes
    ] == [3, 2, 1]
    (report_df,) = reports
    final_plan = get_physical_plan(report_df).partition("\n+- == Initial Plan ==")[0]
    shuffles = [node for node in final_plan.splitlines() if "Exchange" in node]
    assert shuffles and not any("invoice" in node for node in shuffles)


@pytest.mark.parametrize("missing_invoice", ["drop", "keep"])
def test_large_load_cleans_and_counts_edge_cases_consistently(
    spark, tmp_path, monkeypatch, missing_invoice
):
    # Synthetic edge cases: null and empty fields, a duplicate ID, unparseable values and one timestamp in two formats.
    edge_cases = [
        *(
            {"invoice": invoice, "price": price}
            for invoice in (None, "", " ")
            for price in ("4.0", "4.00", "4.0")
        ),
        *(
            {name: None}
            for name in (
                "stock_code",
                "description",
                "quantity",
                "invoice_date",
                "customer_id",
            )
            * 2
        ),
        *(
            {"invoice_date": text, "line_id": 0}
            for text in ("2009-12-01 09:30", "12/1/2009 9:30", "soon")
        ),
    ]
    lines = [*edge_cases, *({"invoice": str(n)} for n in range(100, 200))]
    bronze_df = bronze(
        spark, *lines, *({**line, "load_date": FEB, "price": "0"} for line in lines)
    )
    rules = CleaningRules(missing_invoice)
    target = SnapshotTable(spark, str(tmp_path))

    monkeypatch.setattr(cleaning, "_LINES_PER_WRITER", 40)
    cleaned = clean_snapshots(bronze_df, target, rules=rules)
    assert_same_rows(cleaned.lines, clean_lines(bronze_df, rules))
    assert_same_rows(
        cleaned.report, quality_report(deduplicate_and_classify(bronze_df, rules))
    )
    assert target.load_dates() == [JAN, FEB]


def test_hot_invoice_is_spread_across_write_tasks(
    spark, as_on_a_cluster, tmp_path, monkeypatch
):
    hot_lines = [{"invoice": "hot", "stock_code": str(n)} for n in range(200)]
    bronze_df = bronze(spark, *hot_lines, *({"invoice": str(n)} for n in range(400)))
    monkeypatch.setattr(cleaning, "_LINES_PER_WRITER", 75)
    cleaned = clean_snapshots(bronze_df, SnapshotTable(spark, str(tmp_path)))
    assert_same_rows(cleaned.lines, clean_lines(bronze_df))
    assert cleaned.report[0].repeated_invoice_rows == len(hot_lines)
    assert max(
        size for _, size in cleaned.lines.groupBy(F.input_file_name()).count().collect()
    ) < len(hot_lines)
