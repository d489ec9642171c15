"""Join and union utilities shared across jobs."""

import functools
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    expr,
    lit,
    pmod,
    shiftright,
    when,
    xxhash64,
)

# A hash table with this many keys uses roughly 10 MB.
MAX_BROADCAST_KEYS = 200_000


def skew_safe_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on integer keys so that adaptive query execution can always split skewed partitions.

    Spark splits a skewed join only if both sides come directly from a shuffle and nothing
    downstream relies on the join's partitioning. Grouping by the join key just before or after the
    join silently disables this. Comparing the keys' bitwise complements matches the same rows but
    forces dedicated shuffles. A side that Spark measures as small is still broadcast.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    aliases = {key: f"_other_{key}" for key in ([on] if isinstance(on, str) else on)}
    condition = expr(
        " AND ".join(f"~{key} = ~{alias}" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def never_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that an input that grows with the data stays off the driver.

    Spark estimates table size from compressed files. An id column is 10 to 20 times larger as a
    hash table, and concurrent jobs each build their own.
    """
    return df.hint("merge")


def _id_bit_mask(id_col: Column) -> Column:
    return call_function(
        "shiftleft", lit(1).cast("bigint"), id_col.bitwiseAND(63).cast("int")
    )


def build_id_masks(df: DataFrame, id_col: Column, *group_cols: str) -> DataFrame:
    """Encode each group's integer ids as a bitmap, with one ``_mask`` per ``_block`` of 64 ids.

    The encoding is exact. Sequential ids need one row per 64 ids; sparse ids need at most one each.
    """
    blocks = df.groupBy(*group_cols, shiftright(id_col, 6).alias("_block"))
    return blocks.agg(bit_or(_id_bit_mask(id_col)).alias("_mask"))


def with_found_flag(df: DataFrame, id_col: Column, masks: DataFrame) -> DataFrame:
    """Add ``_found``: true if the id is in the :func:`build_id_masks` bitmap, otherwise null."""
    joined_df = skew_safe_join(
        df.withColumn("_block", shiftright(id_col, 6)), masks, "_block", "left"
    )
    found = when(col("_mask").bitwiseAND(_id_bit_mask(id_col)) != 0, True)
    return joined_df.withColumn("_found", found).drop("_block", "_mask")


def split_by_keys(df: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into those that match ``keys`` and those that do not. Counts ``keys`` eagerly.

    For large key sets, only a fixed-size bitmap of key hashes is broadcast as a prefilter. Rows
    that pass it are shuffled and joined to the actual keys to eliminate false positives.
    """
    join_keys = keys.columns
    join_types = ("left_semi", "left_anti")
    if keys.count() <= MAX_BROADCAST_KEYS:
        return tuple(df.join(keys, join_keys, how) for how in join_types)
    key_hash = xxhash64(
        *(col(name).try_cast(df.schema[name].dataType) for name in join_keys)
    )
    bit_index = pmod(key_hash, lit(64 * MAX_BROADCAST_KEYS))
    flagged_df = with_found_flag(
        df, bit_index, broadcast(build_id_masks(keys, bit_index))
    )
    candidates, pruned = (
        flagged_df.filter(f"_found IS {state}") for state in ("NOT NULL", "NULL")
    )
    matched, unmatched = (
        candidates.join(never_broadcast(keys), join_keys, how) for how in join_types
    )
    return matched.drop("_found"), unmatched.unionByName(pruned).drop("_found")


def filter_to_id_range(df: DataFrame, reference_df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose id is between the minimum and maximum id in ``reference_df``.

    Ids increase over time, so a join with recent rows can skip most files of a large table using
    file statistics. The bounds are computed eagerly.
    """
    min_id, max_id = reference_df.agg(F.min(key), F.max(key)).first()
    return df.filter(col(key).between(lit(min_id), lit(max_id)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )
