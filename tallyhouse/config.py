"""Warehouse configuration classes and the TOML loader."""

from __future__ import annotations

import re
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date
from pathlib import Path

from pyspark.sql.types import StructType

from tallyhouse.errors import ConfigError
from tallyhouse.functions.encodings import normalize_encoding
from tallyhouse.model import CUSTOMER, DEFAULT_DATE, FACT_KEYS, LINE_COLUMNS, PRODUCT
from tallyhouse.sources.csv_files import DEFAULT_ENCODING
from tallyhouse.sources.declarations import (
    build_declared_schema,
    validate_column_sources,
    working_name,
)

TableDefinitions = Mapping[str, Mapping[str, str]]

DIM_DATE = "Dim_Date"
DIM_CUSTOMER = "Dim_Customer"
DIM_PRODUCT = "Dim_Product"
FACT = "Fact_Invoice"

# Default columns and types for each warehouse table. The configuration can override them.
DEFAULT_TABLES: TableDefinitions = {
    DIM_DATE: {
        "DateKey": "int32",
        "InvoiceDate": "date",
        "Year": "int16",
        "Month": "int8",
        "Day": "int8",
    },
    DIM_CUSTOMER: {
        "CustomerKey": "int32",
        "CustomerID": "string",
        "CustomerName": "string unfed",
        "Country": "string",
    },
    DIM_PRODUCT: {
        "ProductKey": "int32",
        "ProductID": "string",
        "Description": "string",
        "Price": "float64",
    },
    FACT: {
        "DateKey": "int32",
        "CustomerKey": "int32",
        "ProductKey": "int32",
        "Quantity": "float64",
        "Price": "float64",
        "LineTotal": "float64",
    },
}

DATE_PARTS = ("year", "month", "day")

# Source columns available to populate each table during a load.
POPULATED_COLUMNS = {
    DIM_DATE: ("date_key", "invoice_date", *DATE_PARTS),
    DIM_CUSTOMER: (CUSTOMER.key, CUSTOMER.natural_key, *CUSTOMER.attributes),
    DIM_PRODUCT: (PRODUCT.key, PRODUCT.natural_key, *PRODUCT.attributes),
    FACT: (*FACT_KEYS, *LINE_COLUMNS, "line_total"),
}

# Join keys that each table definition must include. Year, month and day together can replace invoice_date.
KEY_COLUMNS = {
    DIM_DATE: ("date_key", "invoice_date"),
    DIM_CUSTOMER: (CUSTOMER.key, CUSTOMER.natural_key),
    DIM_PRODUCT: (PRODUCT.key, PRODUCT.natural_key),
    FACT: FACT_KEYS,
}


@dataclass(frozen=True)
class Paths:
    """Locations of the source data and each storage layer."""

    source: str
    bronze: str
    silver: str
    warehouse: str
    logs: str

    @classmethod
    def under(cls, root: str, source: str) -> Paths:
        """Build paths with each layer in its own subdirectory of ``root``."""
        return cls(
            source,
            f"{root}/bronze",
            f"{root}/silver",
            f"{root}/warehouse",
            f"{root}/logs",
        )


@dataclass(frozen=True)
class SourceSettings:
    """Settings for reading source files.

    Attributes:
        format: 'csv' for a CSV file, directory or glob; 'file_table' for a Parquet table with one file per row;
            'block_table' for a Parquet table with one block of a file's bytes per row.
        encoding: the default encoding for files that do not declare one.
        unsound_files: 'skip' ingests only the valid files; 'fail' aborts the run if any file is invalid.
        extra_columns: 'refuse' treats a file with extra columns as invalid; 'keep' passes them through to silver.
    """

    format: str = "csv"
    encoding: str = DEFAULT_ENCODING
    unsound_files: str = "skip"
    extra_columns: str = "refuse"

    def __post_init__(self) -> None:
        _validate_choice(
            "source.format", self.format, "csv", "file_table", "block_table"
        )
        normalize_encoding(self.encoding)
        _validate_choice("source.unsound_files", self.unsound_files, "skip", "fail")
        _validate_choice("source.extra_columns", self.extra_columns, "refuse", "keep")


@dataclass(frozen=True)
class CleaningRules:
    """Validation rules for the cleaning stage.

    Attributes:
        missing_invoice: 'drop' removes lines without an invoice number; 'keep' only counts them.
        dates: 'strict' parses ISO and slash-separated dates; 'free_form' also accepts month names, dots, etc.
    """

    missing_invoice: str = "drop"
    dates: str = "strict"

    def __post_init__(self) -> None:
        _validate_choice(
            "cleaning.missing_invoice", self.missing_invoice, "drop", "keep"
        )
        _validate_choice("cleaning.dates", self.dates, "strict", "free_form")


@dataclass(frozen=True)
class CalendarSettings:
    """Settings for the date dimension's range and how sales are joined to it.

    Attributes:
        first_day: the start date; must be later than the default member's date.
        last_day: the end date, inclusive. Sales outside the range map to the default member.
        match: 'day' ignores the time of day; 'timestamp' only matches sales at exactly midnight.
    """

    first_day: date = date(2000, 1, 1)
    last_day: date = date(2025, 1, 1)
    match: str = "day"

    def __post_init__(self) -> None:
        _validate_choice("calendar.match", self.match, "day", "timestamp")
        if not DEFAULT_DATE < self.first_day <= self.last_day:
            raise ConfigError(
                f"the calendar must start after {DEFAULT_DATE} and not end before it starts"
            )


@dataclass(frozen=True)
class Config:
    """Complete pipeline configuration. Each attribute corresponds to a section of the TOML file."""

    paths: Paths
    source: SourceSettings = field(default_factory=SourceSettings)
    cleaning: CleaningRules = field(default_factory=CleaningRules)
    calendar: CalendarSettings = field(default_factory=CalendarSettings)
    tables: TableDefinitions = field(default_factory=lambda: DEFAULT_TABLES)

    def __post_init__(self) -> None:
        build_star_schemas(self.tables)


def load_config(path: str | Path) -> Config:
    """Load a TOML config file. Only ``[paths]`` is required; each table definition replaces that table's default."""
    sections = {
        "paths": Paths,
        "source": SourceSettings,
        "cleaning": CleaningRules,
        "calendar": CalendarSettings,
    }
    try:
        raw_config = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        tables = {**DEFAULT_TABLES, **raw_config.pop("tables", {})}
        if unknown_sections := sorted(raw_config.keys() - sections.keys()):
            raise ConfigError(
                f"{path} has unknown sections: {', '.join(unknown_sections)}"
            )
        return Config(
            tables=tables,
            **{name: sections[name](**values) for name, values in raw_config.items()},
        )
    except (OSError, tomllib.TOMLDecodeError, TypeError) as error:
        raise ConfigError(f"cannot use {path}: {error}") from error


def build_star_schemas(tables: TableDefinitions) -> dict[str, StructType]:
    """Build the fact and dimension schemas. Raises unless all ``tables`` are valid and include a star schema."""
    declared_schemas = {
        name: build_declared_schema(name, columns) for name, columns in tables.items()
    }
    if missing_tables := [name for name in KEY_COLUMNS if name not in tables]:
        raise ConfigError(f"the declarations lack {', '.join(missing_tables)}")
    if invalid_names := [
        name for name in tables if not re.fullmatch(r"[^\W_]\w*", name)
    ]:
        raise ConfigError(
            f"a table's name must be a plain word, not {invalid_names[0]!r}"
        )
    schemas = {name: declared_schemas[name] for name in KEY_COLUMNS}
    types = {
        name: {working_name(column.name): column.dataType for column in schemas[name]}
        for name in schemas
    }
    for name, keys in KEY_COLUMNS.items():
        derivable_keys = (
            ["invoice_date"] if types[name].keys() >= set(DATE_PARTS) else []
        )
        if missing_keys := [
            key for key in keys if key not in (*types[name], *derivable_keys)
        ]:
            raise ConfigError(f"{name} must declare {', '.join(missing_keys)}")
        validate_column_sources(name, tables[name], POPULATED_COLUMNS[name])
    for name, key in zip((DIM_DATE, DIM_CUSTOMER, DIM_PRODUCT), FACT_KEYS, strict=True):
        if types[name][key] != types[FACT][key]:
            raise ConfigError(f"{name} and {FACT} must declare the same type for {key}")
    return schemas


def _validate_choice(setting: str, value: str, *choices: str) -> None:
    if value not in choices:
        raise ConfigError(
            f"{setting} must be one of {', '.join(choices)}, not {value!r}"
        )
