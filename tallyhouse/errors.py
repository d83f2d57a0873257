"""Exceptions for expected failures in warehouse jobs."""


class WarehouseError(Exception):
    """Base class that lets callers distinguish expected failures from crashes."""


class ConfigError(WarehouseError):
    """A setting or table definition is invalid."""


class MissingDataError(WarehouseError):
    """A required source, snapshot or table is missing or empty."""


class DataQualityError(WarehouseError):
    """A data quality check failed, so nothing was published."""
