"""Parallel JDBC extraction from the operational SQL database."""

from bisect import bisect_left
from collections.abc import Iterable, Mapping
from itertools import accumulate, pairwise

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillbook.model import MODEL, TableSpec
from tillbook.session import run_concurrently
from tillbook.sources.store import Store

SETTINGS_PREFIX = "spark.tillbook.jdbc."
# Without a fetch size, some databases send a whole partition to its task at once.
_DEFAULT_OPTIONS = {"fetchsize": "10000", "preferTimestampNTZ": "true"}
_NUM_STRIDES = 1024


def connection_options(spark: SparkSession) -> dict[str, str]:
    """Read JDBC options, such as ``url``, ``user`` and ``password``, from the Spark config."""
    return {
        name.removeprefix(SETTINGS_PREFIX): value
        for name, value in spark.conf.getAll.items()
        if name.startswith(SETTINGS_PREFIX)
    }


class ExtractFailed(RuntimeError):
    """Raised when a database table cannot be read."""


def _compute_id_ranges(
    spark: SparkSession,
    options: Mapping[str, str],
    table: str,
    key: str,
    partitions: int,
) -> list[tuple[int, ...]]:
    """Return (min id, max id, row count) ranges, each a single id or a fraction of a partition.

    The database counts rows in equal-width strides, and oversized strides are split recursively.
    """

    def query_ranges(subquery: str, group_by: str = "") -> list[tuple[int, ...]]:
        query = f"SELECT MIN(k) AS lo, MAX(k) AS hi, COUNT(k) AS n FROM ({subquery}) ids {group_by}"
        rows = (
            spark.read.format("jdbc").options(**options, query=query).load().collect()
        )
        return [tuple(map(int, row)) for row in rows if row[2]]

    pending, ranges = query_ranges(f"SELECT {key} AS k FROM {table}"), []
    max_rows = sum(row_count for _, _, row_count in pending) / partitions / 4
    while pending:
        min_id, max_id, row_count = pending.pop()
        if row_count <= max_rows or min_id == max_id:
            ranges.append((min_id, max_id, row_count))
        else:
            stride = (
                f"{key} - MOD({key}, {(max_id - min_id) // _NUM_STRIDES + 1}) AS stride"
            )
            subset = f"{table} WHERE {key} BETWEEN {min_id} AND {max_id}"
            pending += query_ranges(
                f"SELECT {key} AS k, {stride} FROM {subset}", "GROUP BY stride"
            )
    return sorted(ranges)


def _build_partition_predicates(
    key: str, ranges: list[tuple[int, ...]], partitions: int
) -> list[str]:
    """Build balanced predicates. Every row matches exactly one, including concurrent inserts."""
    if not ranges or partitions == 1:
        return ["1 = 1"]
    cumulative_counts = list(accumulate(row_count for _, _, row_count in ranges))
    targets = (cumulative_counts[-1] * i / partitions for i in range(1, partitions))
    bounds = [ranges[bisect_left(cumulative_counts, target)][1] for target in targets]
    inner_predicates = [
        f"{key} > {low} AND {key} <= {high}" for low, high in pairwise(bounds)
    ]
    return [
        f"{key} <= {bounds[0]} OR {key} IS NULL",
        *inner_predicates,
        f"{key} > {bounds[-1]}",
    ]


def read_jdbc(
    spark: SparkSession, options: Mapping[str, str], spec: TableSpec, partitions: int
) -> DataFrame:
    """Read a table in ``partitions`` similarly sized partitions and cast it to its declared types.

    The read is range-partitioned on the least skewed key column. Bounds are based on row counts,
    so gaps between ids do not cause skew. ``received_at`` is included if the table has it.
    """
    options = {**_DEFAULT_OPTIONS, **options}
    ranges = {
        key: _compute_id_ranges(spark, options, spec.name, key, partitions)
        for key in spec.key
    }
    key = min(
        ranges, key=lambda name: max((count for _, _, count in ranges[name]), default=0)
    )
    predicates = _build_partition_predicates(key, ranges[key], partitions)
    df = spark.read.jdbc(
        options["url"], spec.name, predicates=predicates, properties=options
    )
    column_names = {*spec.columns, *map(str.lower, df.columns)}
    fields = [field for field in spec.schema if field.name in column_names]
    return df.select(*(col(f.name).cast(f.dataType).alias(f.name) for f in fields))


def extract_tables(
    store: Store, url: str | None, specs: Iterable[TableSpec], partitions: int
) -> None:
    """Copy tables into a store concurrently. On :class:`ExtractFailed`, nothing is committed."""
    options = connection_options(store.spark) | ({"url": url} if url else {})
    if "url" not in options:
        raise ValueError(f"Pass a JDBC URL or set {SETTINGS_PREFIX}url")
    with store.change(unique_keys=False) as change:

        def extract(spec: TableSpec) -> None:
            try:
                change.replace(
                    spec.name, read_jdbc(store.spark, options, spec, partitions)
                )
            except (PySparkException, Py4JJavaError) as error:
                raise ExtractFailed(
                    f"The table {spec.name} could not be read"
                ) from error

        run_concurrently(store.spark, extract, specs)


def extract_table(
    spark: SparkSession,
    source: str | None = None,
    target: str | None = None,
    table: str = "products",
    partitions: int = 8,
) -> DataFrame:
    """Copy one table from the database into a store and return the stored table.

    ``source`` is a JDBC URL and defaults to ``spark.tillbook.jdbc.url``. Other options come from
    Spark config keys with the same prefix, which keeps passwords off the command line.
    """
    store = Store.without_load(spark, target)
    extract_tables(store, source, [MODEL[table]], partitions)
    return store.read(table)
