"""Input tables for the named queries, each stored as ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.errors import MissingDataError
from tallyhouse.model import Dimensions, StarSchema

_TEXT_LINES_SCHEMA = (
    "line_id bigint, load_date date, invoice string, stock_code string, description string, "
    "quantity string, invoice_date string, price string, customer_id string, country string"
)
SCHEMAS = {
    "invoice_files": "file_id bigint, load_date date, file_name string, file_encoding string, file_bytes binary",
    "file_blocks": "block_id bigint, file_id bigint, load_date date, file_encoding string, block_bytes binary",
    "bronze_lines": _TEXT_LINES_SCHEMA,
    "keyed_lines": _TEXT_LINES_SCHEMA,
    "silver_lines": (
        "line_id bigint, load_date date, invoice string, stock_code string, description string, "
        "quantity double, invoice_date timestamp_ntz, price double, customer_id string, country string"
    ),
    "stored_dates": "date_key bigint, invoice_date date",
    "stored_customers": "customer_key bigint, customer_id string, customer_name string, country string",
    "stored_products": "product_key bigint, product_id string, description string, price double",
    "stored_facts": "date_key bigint, customer_key bigint, product_key bigint, quantity int, price double",
}


@contextmanager
def required_source(path: str) -> Iterator[None]:
    """Convert a ``PATH_NOT_FOUND`` error raised while opening ``path`` to :class:`MissingDataError`."""
    try:
        yield
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise MissingDataError(f"there is nothing at {path}") from error
        raise


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet file or directory with an explicit schema. Fail fast if the path does not exist."""
    with required_source(path):
        return spark.read.schema(schema).parquet(path)


@dataclass(frozen=True)
class InputTables:
    """Lazy accessors for the input tables, so ``data_dir`` only needs to contain the ones in use."""

    spark: SparkSession
    data_dir: str

    @property
    def files(self) -> DataFrame:
        """Raw CSV files awaiting ingestion, one per row."""
        return self._read("invoice_files")

    @property
    def bronze(self) -> DataFrame:
        """Ingested lines with source fields as strings. ``line_id`` is unique and gives the source order."""
        return self._read("bronze_lines")

    @property
    def blocks(self) -> DataFrame:
        """Large raw CSV files, split into blocks at arbitrary byte offsets."""
        return self._read("file_blocks")

    @property
    def keyed(self) -> DataFrame:
        """Ingested lines like :attr:`bronze`, but with manually entered dates."""
        return self._read("keyed_lines")

    @property
    def silver(self) -> DataFrame:
        """Cleaned, typed lines."""
        return self._read("silver_lines")

    @property
    def dates(self) -> DataFrame:
        """The existing warehouse's date dimension."""
        return self._read("stored_dates")

    @property
    def customers(self) -> DataFrame:
        """The existing customer dimension. Only the surrogate key is guaranteed to be unique."""
        return self._read("stored_customers")

    @property
    def products(self) -> DataFrame:
        """The existing product dimension. Only the surrogate key is guaranteed to be unique."""
        return self._read("stored_products")

    @property
    def facts(self) -> DataFrame:
        """The existing fact table, with one row per sales line. Identical rows are separate sales."""
        return self._read("stored_facts")

    @property
    def dimensions(self) -> Dimensions:
        """The existing date, customer and product dimensions."""
        return Dimensions(self.dates, self.customers, self.products)

    @property
    def star(self) -> StarSchema:
        """The existing star schema: three dimensions and the fact table."""
        return StarSchema(self.dates, self.customers, self.products, self.facts)

    def path(self, name: str) -> str:
        """Return the path of the table ``name``."""
        return f"{self.data_dir}/{name}.parquet"

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name), SCHEMAS[name])
