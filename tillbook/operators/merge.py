"""Key-based merges: latest-record deduplication and upserts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    count,
    current_timestamp,
    first,
    isnull,
    lit,
    raise_error,
    struct,
    when,
)


def get_latest_records(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key by ``version_cols``, treating null as the oldest.

    Uses an aggregate rather than a window so that versions are reduced before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in (*keys, *version_cols)]
    latest_df = df.groupBy(*keys).agg(
        F.max(struct(*version_cols, *value_cols)).alias("_winner")
    )
    return latest_df.select(*keys, "_winner.*").select(*df.columns)


def upsert(
    target: DataFrame | None,
    updates: DataFrame,
    keys: Sequence[str],
    timestamp_col: str | None = None,
) -> DataFrame:
    """Upsert ``updates`` into ``target``, replacing matched rows and inserting the rest.

    A missing target is treated as empty. Multiple updates for one key fail the job, so deduplicate
    with :func:`get_latest_records` first. If given, ``timestamp_col`` is set to the current time on
    all updates. The added ``action`` column marks rows as ``inserted``, ``updated`` or ``kept``.
    """
    if timestamp_col:
        updates = updates.withColumn(timestamp_col, current_timestamp())
    values = struct(*(name for name in updates.columns if name not in keys))
    duplicate_error = raise_error(
        concat_ws(" ", lit("Several updates for the key"), *keys)
    )
    single_update = when(count("*") == 1, first(values)).otherwise(duplicate_error)
    incoming_df = updates.groupBy(*keys).agg(single_update.alias("_new"))
    existing_df = (updates.limit(0) if target is None else target).select(
        *keys, values.alias("_old")
    )
    action = (
        when(isnull("_new"), "kept")
        .when(isnull("_old"), "inserted")
        .otherwise("updated")
    )
    merged_df = existing_df.join(incoming_df, list(keys), "full").withColumns(
        {"_row": coalesce("_new", "_old"), "action": action}
    )
    return merged_df.select(*keys, "_row.*", "action").select(
        *updates.columns, "action"
    )
