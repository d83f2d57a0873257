"""Parquet tables that are fully replaced using the write-audit-publish pattern.

A new release is staged in a spare directory, ``root/slot_N``, where the job audits it. Renaming the marker
file ``root/_release_N`` then publishes it atomically. A failed check or a crash therefore leaves the
published tables unchanged, and a job can read the same table it is replacing. Concurrent writers to the
same root are not supported.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from tallyhouse.errors import MissingDataError
from tallyhouse.sources import filesystem
from tallyhouse.sources.parquet import WriteResult, write_folder

# One slot each for the current release, the previous release (for in-flight readers) and the draft.
_NUM_RELEASE_SLOTS = 3
_RELEASE_MARKER_PREFIX = "_release_"


@dataclass(frozen=True)
class Draft:
    """The next release of a :class:`TableGroup`, not yet visible to readers."""

    folder: str

    def write(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        **metrics: Column,
    ) -> WriteResult:
        """Write the table ``name`` to this draft."""
        return write_folder(rows, f"{self.folder}/{name}", partition_by, **metrics)


@dataclass(frozen=True)
class TableGroup:
    """A group of tables that are published atomically."""

    spark: SparkSession
    root: str

    def exists(self) -> bool:
        """Return whether a release has been published."""
        return self._release() > 0

    def location(self, name: str) -> str:
        """Return the Parquet directory of the published table ``name``."""
        return f"{self._published_slot()}/{name}"

    def read(self, name: str) -> DataFrame:
        """Read the published table ``name``."""
        return self.spark.read.parquet(self.location(name))

    def read_together(self, *names: str) -> list[DataFrame]:
        """Read several tables from the same release, even if another is published concurrently."""
        slot_path = self._published_slot()
        return [self.spark.read.parquet(f"{slot_path}/{name}") for name in names]

    @contextmanager
    def replacing(self) -> Iterator[Draft]:
        """Yield a draft to write every table to, and publish it unless the block raises."""
        release = self._release()
        yield Draft(self._slot(release + 1))
        if release:
            filesystem.rename(
                self.spark, self._marker(release), self._marker(release + 1)
            )
        else:
            filesystem.create_empty_file(self.spark, self._marker(1))

    def _release(self) -> int:
        return max(
            map(
                int,
                filesystem.list_suffixes(self.spark, self.root, _RELEASE_MARKER_PREFIX),
            ),
            default=0,
        )

    def _published_slot(self) -> str:
        if release := self._release():
            return self._slot(release)
        raise MissingDataError(f"nothing has been published at {self.root}")

    def _slot(self, release: int) -> str:
        return f"{self.root}/slot_{release % _NUM_RELEASE_SLOTS}"

    def _marker(self, release: int) -> str:
        return f"{self.root}/{_RELEASE_MARKER_PREFIX}{release}"


class Table:
    """A single table that is fully replaced on each write."""

    _NAME = "rows"

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._group = TableGroup(spark, root)

    def exists(self) -> bool:
        """Return whether the table has been published."""
        return self._group.exists()

    def location(self) -> str:
        """Return the Parquet directory of the published table."""
        return self._group.location(self._NAME)

    def read(self) -> DataFrame:
        """Read the published table."""
        return self._group.read(self._NAME)

    def replace(
        self,
        rows: DataFrame,
        audit: Callable[[DataFrame], None] | None = None,
        partition_by: Sequence[str] = (),
        **metrics: Column,
    ) -> WriteResult:
        """Stage and publish ``rows``, unless ``audit`` raises on the staged data."""
        with self._group.replacing() as draft:
            result = draft.write(self._NAME, rows, partition_by, **metrics)
            if audit:
                audit(result.rows)
        return result

    def seeded(self, initial_df: DataFrame) -> Table:
        """Return this table, initializing it from ``initial_df`` if it does not exist yet."""
        if not self.exists():
            self.replace(initial_df)
        return self

    def merged_with(self, rows: DataFrame, key: str) -> DataFrame:
        """Return the published data with ``rows`` upserted by ``key``, using the columns of ``rows``."""
        if not self.exists():
            return rows
        unchanged_df = self.read().join(rows.select(key).distinct(), key, "left_anti")
        return rows.unionByName(unchanged_df.select(*rows.columns))
