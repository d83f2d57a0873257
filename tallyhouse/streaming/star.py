"""Streaming loads for the dimension and fact tables."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.model import CUSTOMER, FACT_KEYS, PRODUCT, Dimensions
from tallyhouse.operators.dimensions import Dimension
from tallyhouse.operators.reshape import union_all
from tallyhouse.plans.facts import add_surrogate_keys, lowest_keys
from tallyhouse.session import cached, run_concurrently
from tallyhouse.sources import scratch
from tallyhouse.sources.tables import SCHEMAS
from tallyhouse.streaming.base import BatchTable, ChangeLog, StreamJob

log = logging.getLogger(__name__)

_MEMBER_SCHEMAS = {
    CUSTOMER: "customer_id string, customer_key bigint, line_id bigint, country string",
    PRODUCT: "product_id string, product_key bigint, line_id bigint, description string, price double",
}
_FACT_SCHEMA = (
    "line_id bigint, load_date date, date_key bigint, customer_key bigint, product_key bigint, "
    "quantity double, price double, line_total double"
)


class DimensionUpsert(StreamJob):
    """Upserts the customer and product dimensions. Keys are stable; attributes come from the lowest line ID seen.

    Each micro-batch writes only new or changed members. It reads only earlier batches, so replays are idempotent.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.tables = {
            dimension: ChangeLog(
                spark, f"{root}/{dimension.name}s", schema, dimension.earliest
            )
            for dimension, schema in _MEMBER_SCHEMAS.items()
        }

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        columns = (
            column
            for dimension in self.tables
            for column in (dimension.source_column, *dimension.attributes)
        )
        return stream_df.select("line_id", *columns)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as df:
            run_concurrently(
                self.spark,
                *(
                    partial(self._merge, dimension, df, batch_id)
                    for dimension in self.tables
                ),
            )

    def read(self) -> DataFrame:
        return union_all(
            changelog.fold(changelog.entries()).select(
                F.lit(dimension.name).alias("dimension"),
                F.col(dimension.position).alias("first_line_id"),
                F.col(dimension.key).alias("member_key"),
                F.col(dimension.natural_key).alias("natural_key"),
                *dimension.attributes,
            )
            for dimension, changelog in self.tables.items()
        )

    def _merge(self, dimension: Dimension, batch_df: DataFrame, batch_id: int) -> None:
        changelog = self.tables[dimension]
        changelog.append(
            dimension.changes(changelog.entries(batch_id), batch_df), batch_id
        )


class FactLoad(StreamJob):
    """Appends facts using static dimensions. Lines with no dimension match are quarantined without failing the job."""

    def __init__(self, spark: SparkSession, root: str, dimensions: Dimensions) -> None:
        super().__init__(spark, root)
        self.keys = lowest_keys(dimensions)
        self.facts = BatchTable(spark, f"{root}/facts", _FACT_SCHEMA)
        self.quarantine = BatchTable(
            spark,
            f"{root}/quarantine",
            f"{SCHEMAS['silver_lines']}, missing_keys string",
        )

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Materialize the surrogate key lookups to avoid recomputing them per batch, then start the query."""
        staging_tasks = (
            partial(scratch.stage, keys_df, f"{name}-keys")
            for name, keys_df in vars(self.keys).items()
        )
        self.keys = Dimensions(*run_concurrently(self.spark, *staging_tasks))
        return super().start(stream_df, every)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        missing_keys = F.concat_ws(
            ",", *(F.when(F.col(key).isNull(), key) for key in FACT_KEYS)
        )
        with cached(
            add_surrogate_keys(batch_df, self.keys).withColumn(
                "missing_keys", missing_keys
            )
        ) as df:
            loaded_count = self.facts.append(
                df.filter(F.col("missing_keys") == ""), batch_id
            )["row_count"]
            quarantined_count = self.quarantine.append(
                df.filter(F.col("missing_keys") != ""), batch_id
            )["row_count"]
        log.info(
            "batch %d loaded %d facts and set aside %d lines",
            batch_id,
            loaded_count,
            quarantined_count,
        )

    def read(self) -> DataFrame:
        return self.facts.read()
