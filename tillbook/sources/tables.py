"""Job input: access to the model's tables by name, independent of where they are stored."""

import functools
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession

from tillbook.model import MASTER_DATA, SPECS
from tillbook.operators.grouping import Combine, combine_in_bounded_tasks, probe
from tillbook.sources.extracts import extract_path, read_table
from tillbook.sources.files import Location
from tillbook.sources.store import Store

# Tables up to this size fit in a task's memory, so they are not worth profiling.
SMALL_TABLE_BYTES = 2**25


@dataclass(frozen=True)
class Tables:
    """Named DataFrames, opened lazily.

    Raw extracts may contain duplicates. Loaded tables have one row per key and set ``unique_keys``,
    which lets queries skip the deduplication shuffle. ``extracts`` is the source folder of the raw
    tables, and ``derived`` holds intermediate results shared by several queries.
    ``size`` returns the size of a table's files in bytes, or 0 if unknown.
    """

    read: Callable[[str], DataFrame]
    exists: Callable[[str], bool]
    unique_keys: bool = False
    extracts: str | None = None
    derived: Mapping[str, DataFrame] = field(default_factory=dict)
    size: Callable[[str], int] = field(default=lambda name: 0)

    @classmethod
    def of(cls, spark: SparkSession, source: "Source") -> "Tables":
        """Open a job's ``source``: an extracts folder, a loaded store or a ``Tables`` instance."""
        if isinstance(source, Tables):
            return source
        store = Store(spark, source)
        if store.version:
            return cls(
                functools.cache(store.read),
                store.__contains__,
                store.notes.get("unique_keys", False),
                size=lambda name: sum(
                    Location(spark, path).size() for path in store.paths(name)
                ),
            )
        return cls(
            functools.cache(lambda name: read_table(spark, source, SPECS[name])),
            lambda name: Location(spark, extract_path(source, name)).exists(),
            extracts=source,
            size=functools.cache(
                lambda name: Location(spark, extract_path(source, name)).size()
            ),
        )

    @classmethod
    def from_frames(
        cls, frames: Mapping[str, DataFrame], unique_keys: bool = False
    ) -> "Tables":
        """Wrap DataFrames from any Spark reader."""
        return cls(frames.__getitem__, frames.__contains__, unique_keys)

    def __contains__(self, name: str) -> bool:
        return self.exists(name)

    def __getitem__(self, name: str) -> DataFrame:
        """Read a table without deduplicating it."""
        return self.read(name)

    def deriving(self, **derived: DataFrame) -> "Tables":
        """Return a copy with additional shared intermediate results."""
        return replace(self, derived={**self.derived, **derived})

    def distinct(self, name: str, condition: Column | str = "true") -> DataFrame:
        """Return deduplicated rows matching ``condition``, filtering first for data skipping."""
        return self.without_copies(name, self[name].filter(condition))

    def without_copies(self, name: str, df: DataFrame) -> DataFrame:
        """Deduplicate rows read from the named table.

        Rows with the same id are duplicates, so only the id is compared, which preserves column
        pruning. Rows with the same composite key may differ, so all columns are compared.
        """
        spec = SPECS[name]
        if self.unique_keys or spec in MASTER_DATA:
            return df
        key = spec.key if spec.serial_key else df.columns
        return self.grouped(
            name, df, key, lambda part_df: part_df.dropDuplicates(key), like=df
        )

    def grouped(
        self,
        name: str,
        df: DataFrame,
        key: Sequence[str],
        combine: Combine,
        like: DataFrame,
    ) -> DataFrame:
        """Apply ``combine`` per ``key`` to a table's rows, bounding task size for large tables.

        ``like`` should have roughly the same keys as ``df`` and be cheap to scan.
        """
        if self.size(name) <= SMALL_TABLE_BYTES:
            return combine(df)
        return combine_in_bounded_tasks(df, key, combine, probe(like.select(*key)))


Source = str | Tables
