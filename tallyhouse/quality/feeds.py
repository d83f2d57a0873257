"""Feed-level audits for missing invoices, late-arriving data and encoding errors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_number
from tallyhouse.functions.money import revenue
from tallyhouse.model import has_invoice
from tallyhouse.operators.lookup import Lookup, look_up
from tallyhouse.operators.ordering import add_running_max
from tallyhouse.operators.reshape import stack_variants, union_all
from tallyhouse.sources import scratch

# An optional series prefix, such as 'C' for credit notes, followed by the sequence number. Leading digits that
# would overflow the decimal type are treated as part of the prefix.
_INVOICE_NUMBER_PATTERN = r"(?s)\A *+(.*?)(\d{1,36}) *\z"
_SEQUENCE_NUMBER_TYPE = "decimal(37,0)"
# A series is consecutive if at least this fraction of its delivered numbers directly follow another delivered number.
CONSECUTIVE_SHARE = 0.5
# Only latin1 characters, at least one of them outside ASCII.
_ACCENTED_LATIN1_PATTERN = r"\A[\x00-\x7F]*+[\x80-\xFF][\x00-\xFF]*+\z"


def find_invoice_number_gaps(lines: DataFrame) -> DataFrame:
    """Return each range of invoice numbers missing from all loads, between two delivered numbers in the same series.

    A gap indicates data loss only if ``is_consecutive``; a series that shares another's sequence is mostly gaps.
    ``density`` is the fraction of the series' range that was delivered. Lines whose invoice does not end in a
    sequence number are counted in ``unnumbered_lines``, in a single row with a null series.
    """
    series, sequence_number = (
        F.regexp_extract("invoice", _INVOICE_NUMBER_PATTERN, group) for group in (1, 2)
    )
    has_sequence_number = F.col("invoice").rlike(_INVOICE_NUMBER_PATTERN)
    number = F.col("number")
    delivered = lines.filter(has_sequence_number).select(
        series.alias("series"),
        sequence_number.cast(_SEQUENCE_NUMBER_TYPE).alias("counter"),
    )

    # A number n is a gap boundary if exactly one of n and n - 1 was delivered.
    roles = {
        "delivered": {"number": F.col("counter")},
        "follows": {"number": (F.col("counter") + 1).cast(_SEQUENCE_NUMBER_TYPE)},
    }
    numbers = stack_variants(delivered, "role", roles).groupBy("series", "number")
    numbers = scratch.stage(
        numbers.agg(*(F.bool_or(F.col("role") == role).alias(role) for role in roles)),
        "numbers",
    )
    boundaries = numbers.filter(F.col("delivered") != F.col("follows"))
    with_gap_start = add_running_max(
        boundaries,
        ["number"],
        ["series"],
        first_missing=F.when(F.col("follows"), number),
    )
    gaps = with_gap_start.filter(
        F.col("delivered") & F.col("first_missing").isNotNull()
    ).select(
        "series",
        "first_missing",
        (number - 1).cast(_SEQUENCE_NUMBER_TYPE).alias("last_missing"),
        (number - F.col("first_missing"))
        .cast(_SEQUENCE_NUMBER_TYPE)
        .alias("missing_invoices"),
    )

    delivered_count = F.count_if("delivered")
    consecutive_count = F.count_if(F.col("delivered") & F.col("follows"))
    series_stats = numbers.groupBy("series").agg(
        (delivered_count / (F.max(number) - F.min(number)).cast("double")).alias(
            "density"
        ),
        (consecutive_count >= CONSECUTIVE_SHARE * (delivered_count - 1)).alias(
            "is_consecutive"
        ),
        (delivered_count - consecutive_count).alias("runs"),
    )
    gaps_with_stats = look_up(
        gaps,
        Lookup(
            scratch.stage(series_stats, "series"), ["series"], "inner", row_count="runs"
        ),
    )
    unnumbered = lines.filter(has_invoice() & ~has_sequence_number).agg(
        F.count("*").alias("unnumbered_lines")
    )
    return union_all(
        [gaps_with_stats.drop("runs"), unnumbered.filter(F.col("unnumbered_lines") > 0)]
    )


def compute_arrival_delays(lines: DataFrame) -> DataFrame:
    """Aggregate each load's line count and revenue by calendar months from sale to load (negative if future-dated)."""
    delay = (month_number("load_date") - month_number("invoice_date")).alias(
        "months_after_sale"
    )
    totals = lines.groupBy("load_date", delay).agg(
        F.count("*").alias("line_count"), revenue().alias("revenue")
    )
    load_line_count = F.sum("line_count").over(Window.partitionBy("load_date"))
    return totals.withColumn("load_share", F.col("line_count") / load_line_count)


def find_mojibake_descriptions(lines: DataFrame) -> DataFrame:
    """Return utf-8 descriptions misdecoded as latin1, with the ``repaired`` text, line count and load date range.

    Genuine latin1 text is almost never valid utf-8, so validating its bytes as utf-8 distinguishes the two.
    """
    candidates = (
        lines.filter(F.col("description").rlike(_ACCENTED_LATIN1_PATTERN))
        .groupBy("description")
        .agg(
            F.count("*").alias("line_count"),
            F.min("load_date").alias("first_load_date"),
            F.max("load_date").alias("last_load_date"),
        )
    )
    original_bytes = F.when(
        F.col("description").rlike(_ACCENTED_LATIN1_PATTERN),
        F.encode("description", "ISO-8859-1"),
    )
    repaired = candidates.withColumn(
        "repaired", F.try_validate_utf8(original_bytes.cast("string"))
    )
    return repaired.filter(F.col("repaired").isNotNull())
