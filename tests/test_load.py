"""End-to-end tests of the config-driven pipeline, from a CSV file on disk to the reports."""

from pathlib import Path

import pytest

from tallyhouse.cli import main
from tallyhouse.config import Config, load_config
from tallyhouse.errors import ConfigError
from tallyhouse.plans import stages
from tallyhouse.reports import sales
from tallyhouse.reports.analyst_sql import run_report
from tests.support import (
    FEB,
    HEADER_LINE,
    JAN,
    assert_same_rows,
    get_file_mtimes,
    collect_tuples,
)

EXAMPLES_DIR = Path(__file__).parent.parent / "examples"

# Synthetic sales that exercise each cleaning rule once.
INVOICES_CSV = f"""{HEADER_LINE}
1001,A1,"7"" FRAME, RED",2,12/1/2009 0:00,2.50,C1,UK
1001,B2,CAFÉ MUG,3,12/1/2009 7:45,4.00,C1,France
1001,B2,CAFÉ MUG,3,2009-12-01 07:45:00,4.00,C1,France
1001,B2,CAFÉ MUG,3,12/1/2009 7:45,4.0,C1,France
1002,C3,,1,13/1/2010 9:00,10.00,,Spain
1003,C3,LAMP,1,1/2/2010 9:00,12.00,NA,Italy
,A1,FRAME,5,12/2/2009 10:00,2.50,C2,UK
1004,A1,FRAME,1,not a date,2.50,C3,UK
C1005,A1,FRAME,-2,12/3/2009 10:00,2.50,C3,UK
1006,A1,FRAME,1,12/3/2009 11:00,0,C3,UK
1007,A1,FRAME,two,12/3/2009 12:00,2.50,C3,UK
1008,A1,FRAME,4,7/28/2025 0:00,3.00,C2,UK
"""
LITERAL_MODE_CONFIG = (
    '[cleaning]\nmissing_invoice = "keep"\n[calendar]\nmatch = "timestamp"'
)


def write_config(base_dir, extra_toml="", csv=INVOICES_CSV, encoding="latin1"):
    (base_dir / "source").write_bytes(csv.encode(encoding))
    paths = "".join(
        f'{name} = "{base_dir / name}"\n'
        for name in ("source", "bronze", "silver", "warehouse", "logs")
    )
    (base_dir / "warehouse.toml").write_text(f"[paths]\n{paths}{extra_toml}")
    return str(base_dir / "warehouse.toml")


def get_units_sold(star):
    return collect_tuples(
        sales.best_sellers(star.facts, star.products).drop("description")
    )


def test_load_with_default_config(spark, tmp_path):
    star = stages.run(spark, load_config(write_config(tmp_path)), JAN)

    assert_same_rows(
        star.customers,
        [(1, "C1", None, "UK"), (2, None, None, "Spain"), (3, "C2", None, "UK")],
    )
    expected_products = [
        (1, "A1", '7" FRAME, RED', 2.5),
        (2, "B2", "CAFÉ MUG", 4.0),
        (3, "C3", None, 10.0),
    ]
    assert_same_rows(star.products, expected_products)
    assert sorted(row.date_key for row in star.facts.collect()) == [
        1,
        3624,
        3624,
        3624,
        3656,
        3667,
    ]
    assert get_units_sold(star) == [("A1", 6), ("B2", 6), ("C3", 2)]
    assert collect_tuples(sales.best_months(star.facts, star.dates)) == [
        (2009, 12, 29),
        (2010, 1, 22),
        (1999, 1, 12),
    ]
    assert collect_tuples(sales.month_revenue(star.facts, star.dates, 2009, 12)) == [
        (2009, 12, 29)
    ]
    assert collect_tuples(sales.month_revenue(star.facts, star.dates, 2009, 11)) == []

    sql = "SELECT SUM(Quantity * Price) FROM Fact_Invoice JOIN Dim_Date USING (DateKey) WHERE Year = :year"
    assert collect_tuples(run_report(star, sql, year=2010)) == [(22,)]


def test_load_in_literal_mode(spark, tmp_path, caplog):
    caplog.set_level("INFO", "tallyhouse")
    star = stages.run(
        spark, load_config(write_config(tmp_path, LITERAL_MODE_CONFIG)), JAN
    )

    assert get_units_sold(star) == [("A1", 11), ("B2", 6), ("C3", 2)]
    assert collect_tuples(sales.best_months(star.facts, star.dates)) == [
        (1999, 1, 70.5),
        (2009, 12, 5),
    ]
    assert "missing_invoices=1" in caplog.text
    assert "6 facts took the default date" in caplog.text


def test_stages_run_independently_and_report_row_counts(spark, tmp_path):
    config = load_config(write_config(tmp_path))
    assert stages.land(spark, config, JAN) == [JAN]
    assert collect_tuples(stages.clean(spark, config).report) == [
        (JAN, 12, 1, 1, 4, 2, 1, 3, 6)
    ]
    assert stages.create_tables(spark, config)
    assert stages.open_warehouse(spark, config).read().facts.isEmpty()

    refresh = stages.load(spark, config)
    assert refresh.row_counts == {
        "Dim_Date": 9134,
        "Dim_Customer": 3,
        "Dim_Product": 3,
        "Fact_Invoice": 6,
    }
    assert not stages.create_tables(spark, config)
    assert stages.open_warehouse(spark, config).read().facts.count() == 6


def test_subsequent_load_includes_earlier_facts_unless_landed_only(spark, tmp_path):
    stages.run(spark, load_config(write_config(tmp_path)), JAN)
    free_form_config_path = write_config(
        tmp_path,
        '[cleaning]\ndates = "free_form"',
        f"{HEADER_LINE}\n9,Z,,1,3 Feb 10,1,,",
    )
    assert stages.run(spark, load_config(free_form_config_path), FEB).facts.count() == 7
    assert (
        stages.run(
            spark, load_config(free_form_config_path), FEB, landed_only=True
        ).facts.count()
        == 1
    )


def test_dimension_members_keep_first_seen_attributes(spark, tmp_path):
    january_csv = f"{HEADER_LINE}\n1,A,OLD A,1,12/1/2009,1,C1,UK\n2,B,OLD B,1,12/1/2009,2,C2,France"
    february_csv = f"{HEADER_LINE}\n3,B,NEW B,1,1/5/2010,9,C2,Spain\n4,C,NEW C,1,1/5/2010,3,C3,Italy"
    stages.run(spark, load_config(write_config(tmp_path, csv=january_csv)), JAN)
    for _ in range(2):
        star = stages.run(
            spark, load_config(write_config(tmp_path, csv=february_csv)), FEB
        )
        assert_same_rows(
            star.customers,
            [
                (1, "C1", None, "UK"),
                (2, "C2", None, "France"),
                (3, "C3", None, "Italy"),
            ],
        )
        assert_same_rows(
            star.products,
            [(1, "A", "OLD A", 1.0), (2, "B", "OLD B", 2.0), (3, "C", "NEW C", 3.0)],
        )
    assert (
        spark.read.parquet(f"{tmp_path}/silver").select("line_id").distinct().count()
        == 4
    )


def test_load_with_custom_encoding_extra_column_and_extra_table(spark, tmp_path):
    extra_toml = '[source]\nencoding = "Windows-1252"\nextra_columns = "keep"\n[tables.Dim_Shop]\nShopKey = "int16"'
    csv = f"{HEADER_LINE},Channel\n1,A,€5 MUG,1,12/1/2009,5,C1,UK,web\n1,A,€5 MUG,1,1 Dec 2009,5,C1,UK,shop"
    config_path = write_config(tmp_path, extra_toml, csv, "cp1252")
    assert collect_tuples(
        stages.run(spark, load_config(config_path), JAN).products
    ) == [(1, "A", "€5 MUG", 5.0)]
    shops_df = (
        stages.open_warehouse(spark, load_config(config_path)).others["Dim_Shop"].read()
    )
    assert shops_df.dtypes == [("ShopKey", "smallint")] and shops_df.isEmpty()

    assert (
        main(["log-dropped", "--config", config_path])
        == main(["replay", "--config", config_path])
        == 0
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/silver").select("extra.value"),
        [(["web"],), (["shop"],)],
    )


def test_backfill_checkpoints_progress_in_logs_directory(spark, tmp_path):
    config = load_config(write_config(tmp_path))
    stages.land(spark, config, JAN)
    assert stages.backfill(spark, config) == [JAN]
    assert stages.backfill(spark, config) == []
    assert get_file_mtimes(tmp_path / "logs" / "backfill")


def test_dropped_lines_are_traceable_to_source_records(spark, tmp_path):
    config_path = write_config(tmp_path)
    stages.land(spark, load_config(config_path), JAN)
    assert main(["log-dropped", "--config", config_path]) == 0
    dropped_lines = spark.read.parquet(f"{tmp_path}/logs/dropped_lines").collect()
    assert {line.line_id % 1000: line.rule for line in dropped_lines} == {
        3: "duplicate",
        7: "missing_invoice",
        8: "bad_date",
        **dict.fromkeys([9, 10, 11], "invalid_measure"),
    }


def test_cli_loads_and_reports(spark, tmp_path, capsys):
    config_path = write_config(tmp_path)
    assert main(["land", "--config", config_path, "--load-date", "2010-01-01"]) == 0
    assert main(["backfill", "--config", config_path]) == 0
    assert main(["load", "--config", config_path, "--load-date", "2010-01-01"]) == 0
    assert (
        main(["sql", "--config", config_path, str(EXAMPLES_DIR / "top_products.sql")])
        == 0
    )
    assert "CAFÉ MUG" in capsys.readouterr().out
    assert main(["report", "--config", config_path, "--month", "2009", "12"]) == 0
    assert capsys.readouterr().out.count("29.0") == 2


def test_cli_lists_and_runs_named_queries(spark, odd_dir, tmp_path, capsys):
    assert main(["list"]) == 0
    assert (
        "best_months                    Answer which three months"
        in capsys.readouterr().out
    )
    assert (
        main(
            [
                "query",
                "best_months",
                "--data-dir",
                odd_dir,
                "--save",
                f"{tmp_path}/months",
            ]
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/months").count() == 3
    assert (
        main(
            [
                "query",
                "best_months",
                "--data-dir",
                odd_dir,
                "--output-dir",
                str(tmp_path),
            ]
        )
        == 1
    )


def test_run_aborts_on_first_failed_stage(spark, tmp_path, caplog):
    config_path = write_config(
        tmp_path, '[source]\nencoding = "utf-8"\nunsound_files = "fail"'
    )
    assert main(["run", "--config", config_path, "--load-date", "2010-01-01"]) == 1
    assert "stage land failed" in caplog.text
    assert "undecodable" in caplog.text
    assert not any(
        get_file_mtimes(tmp_path / layer) for layer in ("bronze", "silver", "warehouse")
    )


def test_run_fails_on_header_only_delivery(spark, tmp_path, caplog):
    assert (
        main(
            [
                "run",
                "--config",
                write_config(tmp_path, csv=HEADER_LINE),
                "--load-date",
                "2010-01-01",
            ]
        )
        == 1
    )
    assert "no sound file has records" in caplog.text


@pytest.mark.parametrize(
    "command", [["land"], ["clean"], ["load"], ["load", "--load-date", "2010-01-01"]]
)
def test_stage_fails_on_missing_input(spark, tmp_path, command):
    assert main([*command, "--config", write_config(tmp_path)]) == 1


def test_example_config_matches_defaults():
    example_config = load_config(EXAMPLES_DIR / "warehouse.toml")
    assert example_config == Config(example_config.paths)


@pytest.mark.parametrize(
    ("extra", "complaint"),
    [
        ('[tables.Dim_Date]\nDateKey = "decimal"', "unknown type"),
        ("[tables.Dim_Date]", "declares no columns"),
        ('[tables.Dim_Date]\nDateKey = "int32"', "must declare invoice_date"),
        ('[tables.Dim_Date]\nDateKey = "int64"\nInvoiceDate = "date"', "same type"),
        ('[tables.Dim_Shop]\nShopKey = "uuid"', "unknown type"),
        ('[tables."../Shop"]\nShopKey = "int32"', "plain word"),
        (
            '[tables.Dim_Product]\nProductKey = "int32"\nProductID = "string"\nUnitPrice = "float64"',
            "feeds UnitPrice",
        ),
        ('[source]\nencoding = "ebcdic"', "source.encoding"),
        ("[calendar]\nlast_day = 1990-01-01", "calendar"),
        ("[cleaning]\ntrim = true", "trim"),
        ("[schedule]", "unknown sections"),
        ("not toml", "cannot use"),
    ],
)
def test_load_config_rejects_invalid_settings(tmp_path, extra, complaint):
    with pytest.raises(ConfigError, match=complaint):
        load_config(write_config(tmp_path, extra))
