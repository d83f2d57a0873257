"""Tests for replaying lines that were quarantined for invalid dates."""

from datetime import datetime

import pytest
from dateutil import parser

from tallyhouse.plans.cleaning import clean_snapshots
from tallyhouse.plans.queries import quarantine_replay
from tallyhouse.plans.replay import QuarantineReplay
from tallyhouse.quality.losses import log_dropped_lines
from tallyhouse.sources.snapshots import SnapshotTable
from tests import brute_force
from tests.support import FEB, assert_same_rows, bronze, read_records

FREEFORM_TIMESTAMP = "1 Dec 09 9:30 am"


def parse_timestamp_or_none(text, load_date):
    class PivotYearParserInfo(parser.parserinfo):
        def convertyear(self, year, century_specified=False):
            min_year = load_date.year - 50
            return (
                year
                if century_specified or year > 99
                else min_year + (year - min_year) % 100
            )

    if text is None or "." in text and brute_force.read_number(text) is not None:
        return None
    try:
        return parser.parse(
            text,
            PivotYearParserInfo(),
            default=datetime.combine(load_date, datetime.min.time()),
            ignoretz=True,
        )
    except ValueError:
        return None


def test_replay_matches_dateutil_on_sample_data(spark, sample_data):
    lines = sorted(
        read_records(sample_data / "sf0.01", "keyed_lines"),
        key=lambda line: line["line_id"],
    )

    def get_dedup_key(line, ts):
        return tuple({**line, "line_id": None, "invoice_date": ts}.values())

    seen_keys = {
        get_dedup_key(line, ts)
        for line in lines
        if (ts := brute_force.read_time(line["invoice_date"]))
    }
    expected = []
    for line in lines:
        if not brute_force.read_time(line["invoice_date"]):
            ts = parse_timestamp_or_none(
                line["invoice_date"] and line["invoice_date"].upper(), line["load_date"]
            )
            rules = {
                "bad_date": ts is None,
                "missing_invoice": not line["invoice"],
                "duplicate": get_dedup_key(line, ts) in seen_keys,
                "invalid_measure": min(
                    brute_force.read_number(line[name]) or 0
                    for name in ("quantity", "price")
                )
                <= 0,
                "restored": True,
            }
            expected.append(
                (line["line_id"], line["load_date"], ts, next(filter(rules.get, rules)))
            )
            seen_keys.add(get_dedup_key(line, ts))
    assert {row[-1] for row in expected} == rules.keys()
    assert_same_rows(quarantine_replay(spark, str(sample_data / "sf0.01")), expected)


def test_replay_is_idempotent_after_partial_failure(spark, tmp_path, monkeypatch):
    bronze_df = bronze(
        spark,
        {"invoice_date": FREEFORM_TIMESTAMP},
        {},
        {"invoice_date": FREEFORM_TIMESTAMP, "price": "2.00"},
        {"invoice_date": "December 1st, 2009 at 09:30", "price": "2.00"},
        {"invoice_date": FREEFORM_TIMESTAMP, "invoice": ""},
        {"invoice_date": FREEFORM_TIMESTAMP, "price": "ask"},
        {"invoice_date": "12.50"},
        {"invoice_date": FREEFORM_TIMESTAMP, "load_date": FEB},
    )
    job = QuarantineReplay(
        *(
            SnapshotTable(spark, f"{tmp_path}/{name}")
            for name in ("silver", "quarantine", "history")
        )
    )
    clean_snapshots(bronze_df, job.silver)
    log_dropped_lines(bronze_df, job.quarantine)

    def simulate_cluster_failure(*_):
        raise OSError("lost")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="lost"):
        patch.setattr(SnapshotTable, "rewrite", simulate_cluster_failure)
        job.run(bronze_df)
    for _ in range(2):
        job.run(bronze_df)

    quarantined = {
        1: "duplicate",
        4: "duplicate",
        5: "missing_invoice",
        6: "invalid_measure",
        7: "bad_date",
    }
    assert_same_rows(
        job.outcomes().select("line_id", "outcome"),
        [*quarantined.items(), (3, "restored"), (8, "restored")],
    )
    assert_same_rows(
        job.silver.read().select("line_id", "price"), [(2, 2.0), (3, 2.0), (8, 2.0)]
    )
    raw_dates = dict(bronze_df.select("line_id", "invoice_date").collect())
    duplicate_of = {1: 2, 4: 3}
    expected = [
        (line_id, rule, duplicate_of.get(line_id), raw_dates[line_id])
        for line_id, rule in quarantined.items()
    ]
    assert_same_rows(
        job.quarantine.read().select("line_id", "rule", "duplicate_of", "invoice_date"),
        expected,
    )
