"""A versioned store of Parquet tables with atomic multi-table commits.

Overwriting a Parquet folder deletes the old rows before the new ones are durable. Instead, every
write goes to a new folder under ``tables/``, and a numbered manifest under ``versions/``, written
last, lists the current folders. A job that fails midway leaves the previous version intact. Files
are never deleted, and a store supports only one writer at a time.
"""

import json
import re
import uuid
from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillbook.operators.joins import split_by_keys, union_all, filter_to_id_range
from tillbook.session import create_empty_df
from tillbook.sources.arrangement import SORT_ORDERS, read_by_status, write_sorted
from tillbook.sources.files import Location
from tillbook.workspace import new_folder

_TABLES_DIR = "tables"
_VERSIONS_DIR = "versions"


class Store:
    """A snapshot of the tables under a path, taken when opened and updated by its own commits.

    ``notes`` holds small JSON metadata committed with the tables, such as a batch number.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._versions = Location(spark, f"{self.path}/{_VERSIONS_DIR}")
        files = [name for name in self._versions.names() if name.endswith(".json")]
        manifest = json.loads((self._versions / files[-1]).read_text()) if files else {}
        self.version: int = manifest.get("version", 0)
        self.notes: dict = manifest.get("notes", {})
        self.tables: dict[str, dict] = manifest.get("tables", {})

    @classmethod
    def at(cls, spark: SparkSession, path: str | None) -> "Store":
        """Open the store at ``path``, or a new one in the shared folder if no path is given."""
        return cls(spark, path or new_folder(spark, "store"))

    @classmethod
    def without_load(cls, spark: SparkSession, path: str | None) -> "Store":
        """Like :meth:`at`, but reject a store that holds load output, to avoid overwriting it."""
        store = cls.at(spark, path)
        if "load" in store.notes or "ready" in store:
            raise ValueError(f"{store.path} holds a load, which this job would replace")
        return store

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def paths(self, name: str) -> list[str]:
        """Return a table's current Parquet folders and files, for use by external readers."""
        return [f"{self.path}/{path}" for path in self.tables[name]["paths"]]

    def is_present(self, name: str) -> bool:
        """Return whether the table is in the manifest and all of its paths still exist."""
        return name in self and all(
            Location(self.spark, p).exists() for p in self.paths(name)
        )

    def superseded(self) -> list[str]:
        """List table folders the current version does not reference, for a retention job to delete.

        Call this only while no job is writing, since uncommitted folders are also listed.
        """
        in_use = set().union(*map(_folder_ids, self.tables.values()))
        roots = [
            Location(self.spark, f"{self.path}/{_TABLES_DIR}/{name}")
            for name in self.tables
        ]
        return [
            f"{root}/{name}"
            for root in roots
            for name in root.names()
            if name not in in_use
        ]

    def read(self, name: str) -> DataFrame:
        """Read a table snapshot. Later commits do not affect the returned DataFrame."""
        return self.open(self.tables[name])

    def open(self, entry: dict) -> DataFrame:
        """Read the data referenced by a manifest entry."""
        schema = StructType.fromJson(entry["schema"])
        paths = [f"{self.path}/{path}" for path in entry["paths"]]
        if not paths:
            return create_empty_df(self.spark, schema)
        if entry.get("arranged") and "status" in schema.names:
            groups = groupby(
                sorted(paths), lambda path: path.split("/status_group=")[0]
            )
            return union_all(
                read_by_status(self.spark, schema, base, [*group])
                for base, group in groups
            )
        return self.spark.read.schema(schema).parquet(*paths).select(*schema.names)

    @contextmanager
    def change(self, **notes) -> Iterator["Change"]:
        """Open a transaction that commits its writes and ``notes`` if the block succeeds."""
        change = Change(self, notes)
        yield change
        version = self.version + 1
        manifest = json.dumps(
            {"version": version, "notes": change.notes, "tables": change.tables}
        )
        (self._versions / f"{version:010d}.json").create_text(manifest)
        self.version, self.notes, self.tables = version, change.notes, change.tables


class Change:
    """An uncommitted transaction, invisible to readers. Threads may write to different tables."""

    def __init__(self, store: Store, notes: dict):
        self._store = store
        self.notes = {**store.notes, **notes}
        self.tables = dict(store.tables)

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def read(self, name: str) -> DataFrame:
        """Read a table, including this transaction's uncommitted writes."""
        return self._store.open(self.tables[name])

    def replace(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table with ``df`` and return the rows read back from storage."""
        folder = self.reserve(name, df.schema)
        if self.tables[name].get("arranged"):
            write_sorted(name, df, folder)
        elif partition_by:
            # Rebalance to avoid small files while still splitting large partitions across tasks.
            df.hint("rebalance", *partition_by).write.partitionBy(
                *partition_by
            ).parquet(folder)
        else:
            df.write.parquet(folder)
        return self.read(name)

    def arrange(self, name: str, df: DataFrame) -> DataFrame:
        """Like :meth:`replace`, using the table's sorted layout, if any. Later writes keep it."""
        self.tables[name] = {"arranged": name in SORT_ORDERS}
        return self.replace(name, df)

    def reserve(self, name: str, schema: StructType | None = None) -> str:
        """Point ``name`` at a new folder and return its path, for writing a table or a model."""
        folder = _new_folder(name)
        self._record(name, schema or StructType(), [folder])
        return f"{self._store.path}/{folder}"

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append to a table with a plain or sorted layout and read back only the new rows."""
        existing_paths = self._paths(name)
        appended_df = self.replace(name, df)
        self._record(name, df.schema, existing_paths + self._paths(name))
        return appended_df

    def split(
        self,
        df: DataFrame,
        is_accepted: Column,
        *,
        table: str,
        columns: Sequence[str],
        rejects: str,
        append: bool = False,
    ) -> None:
        """Write accepted rows' ``columns`` to ``table`` and the rest to ``rejects`` in one pass."""
        folder = _new_folder(table)
        flagged_df = df.withColumn("accepted", is_accepted.eqNullSafe(True))
        flagged_df.write.partitionBy("accepted").parquet(f"{self._store.path}/{folder}")
        outputs = [
            (table, "true", df.select(*columns).schema),
            (rejects, "false", df.schema),
        ]
        for name, value, schema in outputs:
            paths = self._paths(name) if append else []
            partition_path = f"{folder}/accepted={value}"
            if Location(
                self._store.spark, f"{self._store.path}/{partition_path}"
            ).exists():
                paths.append(partition_path)
            self._record(name, schema, paths)

    def replace_keys(self, name: str, keys: DataFrame, df: DataFrame) -> None:
        """Delete rows matching ``keys`` and insert ``df``, in a plain or sorted table layout.

        Only files that contain a matching key are rewritten. A missing table is treated as empty.
        ``keys`` is evaluated several times, so it should be cheap to compute.
        """
        if not self._paths(name):
            self.replace(name, df)
            return
        entry = self.tables[name]
        schema = self.read(name).schema
        reader = self._store.spark.read.schema(schema).option(
            "recursiveFileLookup", True
        )
        stored_df = reader.parquet(
            *(f"{self._store.path}/{path}" for path in entry["paths"])
        )
        matched_names = _find_files_with_keys(stored_df, keys)
        files = [
            file[file.rindex(f"/{_TABLES_DIR}/") + 1 :]
            for file in stored_df.inputFiles()
        ]
        stale_files = [
            file for file in files if file.rsplit("/", 1)[1] in matched_names
        ]
        _, unmatched_df = split_by_keys(
            self._store.open({**entry, "paths": stale_files}), keys
        )
        # Only folders with a rewritten file need to be tracked file by file in the manifest.
        affected_ids = set(map(_folder_id, stale_files))
        unaffected_paths = [
            path for path in entry["paths"] if _folder_id(path) not in affected_ids
        ]
        retained_files = [
            f for f in set(files) - set(stale_files) if _folder_id(f) in affected_ids
        ]
        self._record(name, schema, sorted(unaffected_paths + retained_files))
        self.append(name, df.unionByName(unmatched_df))

    def compact(self, max_folders: int) -> None:
        """Sort and rewrite each table that spans more than ``max_folders`` folders."""
        for name, entry in list(self.tables.items()):
            if len(_folder_ids(entry)) > max(max_folders, 1):
                df = self.read(name)
                self.replace(name, df.orderBy(*df.columns))

    def gather_small(self, max_folders: int, small_bytes: int) -> None:
        """Compact a table's small folders once it has more than ``max_folders`` candidate folders.

        Folders of at least ``small_bytes`` are marked ``settled`` and are no longer candidates, so
        the cost does not grow with table size.
        """
        for name, entry in list(self.tables.items()):
            settled_ids = _folder_ids(entry).intersection(entry.get("settled", ()))
            if len(_folder_ids(entry) - settled_ids) <= max(max_folders, 1):
                continue
            sizes, root = Counter(), Location(self._store.spark, self._store.path)
            for path in entry["paths"]:
                if _folder_id(path) not in settled_ids:
                    sizes[_folder_id(path)] += (root / path).size()
            settled_ids |= {
                folder for folder, size in sizes.items() if size >= small_bytes
            }
            retained_paths = [
                path for path in entry["paths"] if _folder_id(path) in settled_ids
            ]
            self.tables[name] = {
                **entry,
                "paths": retained_paths,
                "settled": sorted(settled_ids),
            }
            if small_paths := sorted(set(entry["paths"]) - set(retained_paths)):
                df = self._store.open({**entry, "paths": small_paths})
                self.append(name, df.orderBy(*df.columns))

    def forget(self, name: str) -> None:
        """Drop a table from the manifest if it exists, without deleting its files."""
        self.tables.pop(name, None)

    def _paths(self, name: str) -> list[str]:
        return list(self.tables[name]["paths"]) if name in self else []

    def _record(self, name: str, schema: StructType, paths: list[str]) -> None:
        entry = {"schema": schema.jsonValue(), "paths": paths}
        self.tables[name] = self.tables.get(name, {}) | entry


def _find_files_with_keys(stored_df: DataFrame, keys: DataFrame) -> set[str]:
    """Return the names of the files that contain any of the keys."""
    file_name = stored_df.metadataColumn("_metadata")["file_name"].alias("_file")
    candidates = filter_to_id_range(
        stored_df.select(*keys.columns, file_name), keys, keys.columns[0]
    )
    matches, _ = split_by_keys(candidates, keys)
    return {name for (name,) in matches.select("_file").distinct().collect()}


def _new_folder(name: str) -> str:
    return f"{_TABLES_DIR}/{name}/{uuid.uuid4().hex}"


def _folder_id(path: str) -> str:
    return re.search("[0-9a-f]{32}", path)[0]


def _folder_ids(entry: dict) -> set[str]:
    return set(map(_folder_id, entry["paths"]))
