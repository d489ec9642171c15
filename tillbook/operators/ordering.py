"""Skew-resistant rank, running sum, lag and lead over ordered groups of any size.

A window function processes each group in one task, which fails when one store or order holds a
third of the rows, or when the group is the whole table. :func:`over_ordered_groups` instead
range-partitions the rows evenly. A group's rows within one partition are called a *piece*. The
window runs within each piece, and its result is combined with a carry value computed from one
partial aggregate per piece of the group.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from tillbook.functions.money import zero_if_null
from tillbook.workspace import materialize

Order = Sequence[Column | str]

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class GroupFunction:
    """A window function that can be evaluated over a group spanning several partitions.

    ``summary`` is the partial aggregate of a piece. ``carry`` takes that aggregate and a window
    over the group's pieces. ``finish`` takes a window over a piece's rows and the carry value,
    which is null if the group lies in a single partition.
    """

    summary: Column
    carry: Callable[[Column, WindowSpec], Column]
    finish: Callable[[WindowSpec, Column], Column]


def _sum_preceding(summary: Column, pieces: WindowSpec) -> Column:
    return F.sum(summary).over(pieces.rowsBetween(*_PRECEDING_FRAME))


def rank() -> GroupFunction:
    """Rank each row as one plus the number of rows that sort strictly before it in its group."""
    return GroupFunction(
        count("*"),
        _sum_preceding,
        lambda window, carry: F.rank().over(window) + zero_if_null(carry),
    )


def running_sum(column: str) -> GroupFunction:
    """Sum a non-null column up to and including the current row."""
    return GroupFunction(
        F.sum(column),
        _sum_preceding,
        lambda window, carry: F.sum(column).over(window.rowsBetween(*_CUMULATIVE_FRAME))
        + zero_if_null(carry),
    )


def group_sum(column: str) -> GroupFunction:
    """Sum a column over the row's entire group."""
    return GroupFunction(
        F.sum(column),
        lambda summary, pieces: F.sum(summary).over(
            pieces.rowsBetween(*_UNBOUNDED_FRAME)
        ),
        lambda window, carry: coalesce(
            carry, F.sum(column).over(window.rowsBetween(*_UNBOUNDED_FRAME))
        ),
    )


def group_lag(column: str) -> GroupFunction:
    """Get the column's value in the previous row, or null for a group's first row."""
    return _make_offset_function(column, max_by, lag)


def group_lead(column: str) -> GroupFunction:
    """Get the column's value in the next row, or null for a group's last row."""
    return _make_offset_function(column, min_by, lead)


def _make_offset_function(
    column: str, boundary_agg: Callable, offset_fn: Callable
) -> GroupFunction:
    # Wrap the value in a struct to distinguish a null value from a missing adjacent row.
    wrapped = struct(column)
    return GroupFunction(
        boundary_agg(wrapped, "_position"),
        lambda summary, pieces: offset_fn(summary).over(pieces),
        lambda window, carry: coalesce(offset_fn(wrapped).over(window), carry)[column],
    )


def over_ordered_groups(
    df: DataFrame, group: Sequence[str], order: Order, **functions: GroupFunction
) -> DataFrame:
    """Add one window column per keyword, partitioned by ``group`` and ordered by ``order``.

    The sorted rows are checkpointed eagerly: range partition boundaries are sampled, and must not
    change between the two passes or after an executor is lost.
    """
    position_cols = {
        "_slice": spark_partition_id(),
        "_position": monotonically_increasing_id(),
    }
    sorted_df = df.orderBy(*group, *order).withColumns(position_cols)
    if not group:
        sorted_df = sorted_df.withColumn("_whole_table", lit(True))
        group = ["_whole_table"]
    sorted_df = materialize(sorted_df)
    piece_id = struct("_slice", *group).alias("_piece")
    summary_window = Window.partitionBy(*group).orderBy("_slice")
    carry_df = (
        sorted_df.groupBy("_slice", *group)
        .agg(
            *(
                function.summary.alias(f"_of_{name}")
                for name, function in functions.items()
            )
        )
        .select(
            piece_id,
            count("*")
            .over(summary_window.rowsBetween(*_UNBOUNDED_FRAME))
            .alias("_pieces"),
            *(
                function.carry(col(f"_of_{name}"), summary_window).alias(
                    f"_into_{name}"
                )
                for name, function in functions.items()
            ),
        )
        .filter("_pieces > 1")
    )
    row_window = Window.partitionBy("_slice", *group).orderBy(*order)
    # Safe to broadcast: only a partition's first and last groups can be split and need a carry row.
    joined_df = sorted_df.select("*", piece_id).join(
        broadcast(carry_df), "_piece", "left"
    )
    return joined_df.select(
        *df.columns,
        *(
            function.finish(row_window, col(f"_into_{name}")).alias(name)
            for name, function in functions.items()
        ),
    )


def top_per_group(
    df: DataFrame, group: Sequence[str], order: Order, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``place``.

    Spark applies the limit in every task before the shuffle, so a skewed group shuffles few rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return df.withColumn("place", row_number).filter(col("place") <= limit)


def quantile_scores(
    df: DataFrame, measures: Mapping[str, Column], best: int
) -> dict[str, Column]:
    """Build expressions that assign non-null measures a quantile score from 1 to ``best``.

    The score is ``1 + floor(best * p)``, where ``p`` is the fraction of rows with a lower value.
    Only each score's lower bound is collected, so applying the scores needs no sort or join.
    """
    measures_df = df.select(*(expr.alias(name) for name, expr in measures.items()))
    unpivoted_df = measures_df.unpivot([], list(measures), "measure", "value")
    value_counts = unpivoted_df.groupBy("measure", "value").count()
    cumulative_counts = over_ordered_groups(
        value_counts,
        ["measure"],
        ["value"],
        up_to=running_sum("count"),
        everyone=group_sum("count"),
    )
    score_col = F.expr(f"1 + {best} * (up_to - count) DIV everyone").alias("grade")
    score_exprs = {name: lit(1) for name in measures}
    for name, score, lower_bound in sorted(
        cumulative_counts.groupBy("measure", score_col).min("value").collect()
    ):
        score_exprs[name] = when(measures[name] >= lower_bound, score).otherwise(
            score_exprs[name]
        )
    return score_exprs
