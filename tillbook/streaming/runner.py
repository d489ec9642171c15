"""Shared utilities for reading extracts as streams and processing each micro-batch exactly once.

Rows and their duplicates can arrive months late and must still be handled correctly, so state
cannot be bounded by a watermark. It is instead kept in tables in the job's store and committed with
the results. This allows one bit of state per id, deduplication before the shuffle, and splitting
joins on skewed keys; Spark's stateful operators support none of these.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_or, col, expr, isnotnull, isnull, shiftright

from tillbook.model import TableSpec
from tillbook.operators.joins import filter_to_id_range
from tillbook.session import create_empty_df
from tillbook.sources.extracts import extract_path
from tillbook.sources.files import Location
from tillbook.sources.store import Change, Store
from tillbook.workspace import materialize

# Every batch adds a folder to the tables it appends to, and later batches have to open them all.
MAX_RECENT_FOLDERS = 50
# Folders below this size are compacted as they accumulate. Compaction never rewrites larger ones.
SMALL_FOLDER_BYTES = 128 * 2**20


@dataclass(frozen=True)
class Pace:
    """Trigger and batch size settings for a streaming query.

    Without an ``interval``, such as ``"1 minute"``, a job processes the available files and
    returns. With one, it runs until stopped. ``files_per_batch`` sets ``maxFilesPerTrigger``.
    """

    files_per_batch: int = 1000
    interval: str | None = None


class StreamJob:
    """A job that streams a folder of extracts into a store, which also holds its checkpoint."""

    def __init__(
        self, spark: SparkSession, source: str, target: str | None, trigger_config: Pace
    ):
        self.store = Store.without_load(spark, target)
        self._spark = spark
        self._source = source
        self._pace = trigger_config

    def read(self, spec: TableSpec) -> DataFrame:
        """Read an extract's existing and new files as a stream, using its declared schema."""
        path = extract_path(self._source, spec.name)
        if Location(self._spark, path).is_file():
            # The file stream source requires a directory or glob, so match a single file with a glob.
            path = extract_path(self._source, f"{{{spec.name}}}")
        reader = self._spark.readStream.schema(spec.schema)
        return reader.option("maxFilesPerTrigger", self._pace.files_per_batch).parquet(
            path
        )

    def run(
        self, stream: DataFrame, process_batch: Callable[[Change, DataFrame], None]
    ) -> Store:
        """Call ``process_batch`` on each batch and commit its writes together with the batch id.

        A batch replayed after a restart is skipped if it was already committed.
        """

        def commit_batch(batch: DataFrame, batch_id: int) -> None:
            if batch_id > self.store.notes.get("batch", -1):
                with self.store.change(batch=batch_id) as change:
                    process_batch(change, batch)
                    change.gather_small(MAX_RECENT_FOLDERS, SMALL_FOLDER_BYTES)

        checkpoint = Location(self._spark, f"{self.store.path}/checkpoint")
        if "batch" in self.store.notes and not checkpoint.exists():
            raise FileNotFoundError(
                f"{checkpoint} is gone, so the stream needs a new target"
            )
        interval = self._pace.interval
        query = (
            stream.writeStream.foreachBatch(commit_batch)
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
            .start(checkpointLocation=str(checkpoint))
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if "batch" not in self.store.notes:
            # No files have arrived yet, so process an empty batch to create the output tables.
            with self.store.change() as change:
                process_batch(change, create_empty_df(self._spark, stream.schema))
        return self.store


def deduplicate_across_batches(change: Change, df: DataFrame, key: str) -> DataFrame:
    """Return distinct rows with a non-null id not seen in earlier batches, and mark those ids as seen.

    The state table ``seen/<key>`` holds a bitmask for each block of 64 consecutive ids.
    """
    state_table = f"seen/{key}"
    block = shiftright(key, 6).alias("block")
    bit = expr(f"shiftleft(1L, int({key} & 63))")
    new_rows = materialize(df.filter(isnotnull(key)).distinct())
    if state_table in change:
        blocks = materialize(new_rows.select(block).distinct())
        seen_masks = (
            filter_to_id_range(change.read(state_table), blocks, "block")
            .join(blocks, "block", "left_semi")
            .groupBy("block")
            .agg(bit_or("ids").alias("ids"))
        )
        is_new = isnull("ids") | (col("ids").bitwiseAND(bit) == 0)
        rows_with_masks = new_rows.select("*", block).join(seen_masks, "block", "left")
        new_rows = materialize(rows_with_masks.filter(is_new).select(*df.columns))
    new_masks = new_rows.groupBy(block).agg(bit_or(bit).alias("ids"))
    change.append(state_table, new_masks.sortWithinPartitions("block"))
    return new_rows


def union_with_stored(change: Change, table_name: str, df: DataFrame) -> DataFrame:
    """Union ``df`` with a stored table, or return it unchanged if the table does not exist yet."""
    return (
        df.unionByName(change.read(table_name).select(*df.columns))
        if table_name in change
        else df
    )


def read_or_empty(change: Change, table_name: str, like: DataFrame) -> DataFrame:
    """Read a stored table if it exists, or return an empty DataFrame with the schema of ``like``."""
    return change.read(table_name) if table_name in change else like.limit(0)
