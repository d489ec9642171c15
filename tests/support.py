"""Shared test helpers for local Spark sessions, sample data and result comparison."""

import math
import os
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.functions.duckdb_sql import COMMON_CTES
from tillbook.model import EXTRACTED, INCOMING_ROWS, SPECS
from tillbook.session import build_session


def create_local_session(scratch_dir: Path, **settings: str) -> SparkSession:
    """Create a local SparkSession tuned for small data that writes only under ``scratch_dir``."""
    spark = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": (
                "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:ReservedCodeCacheSize=512m"
                f" -Dderby.system.home={scratch_dir}"
            ),
            "spark.buffer.pageSize": "1m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(scratch_dir / "shared"),
            "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
            **settings,
        },
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def get_sample_folder(scale_factor: str) -> str:
    """Return the path to the sample extracts for a scale factor such as ``sf0.01``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def append_parquet_file(folder: Path, table_name: str, rows: list[dict]) -> None:
    """Append rows to a table's extract as a new Parquet part file."""
    extract_dir = folder / f"{table_name}.parquet"
    extract_dir.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(rows, to_arrow_schema(SPECS[table_name].schema))
    pq.write_table(
        table, extract_dir / f"part-{len(list(extract_dir.iterdir())):03d}.parquet"
    )


def write_extracts(folder: Path, tables: dict[str, list[dict]], files: int = 1) -> str:
    """Write each table's rows round-robin across ``files`` part files and return the folder."""
    for table_name, rows in tables.items():
        for file_index in range(files):
            append_parquet_file(folder, table_name, rows[file_index::files])
    return str(folder)


def create_df(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a JVM-backed DataFrame via Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def format_rows(df: DataFrame) -> str:
    """Format a small DataFrame in row order, joining values with commas and rows with semicolons."""
    return "; ".join(",".join(map(str, row)) for row in collect_tuples(df))


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def query_duckdb(folder: str, query: str) -> pa.Table:
    """Run a DuckDB query against the extracts in ``folder`` and return an Arrow table."""
    with duckdb.connect() as conn:
        for table_name in (spec.name for spec in (*EXTRACTED, INCOMING_ROWS)):
            path = Path(folder, f"{table_name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {table_name} AS FROM read_parquet('{files}')")
        return pa.table(conn.sql(query))


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a DataFrame or Arrow table as tuples, preserving row order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def exact(folder: str, query: str) -> list[tuple]:
    """Return the rows of a DuckDB query that may reference the common CTEs, such as ``sales``."""
    return collect_tuples(query_duckdb(folder, f"WITH {COMMON_CTES} {query}"))


def sort_rows(rows: list[tuple]) -> list[tuple]:
    """Sort rows by their non-float values, nulls first."""

    def sort_key(row: tuple) -> list:
        return [
            (value is not None, value) for value in row if not isinstance(value, float)
        ]

    return sorted(rows, key=sort_key)


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted


def assert_matches_sql(df: DataFrame, folder: str, query: str) -> int:
    """Assert that column names, types and rows match DuckDB's result, and return the row count."""
    actual = df.toArrow()
    expected = query_duckdb(folder, query)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        sort_rows(collect_tuples(actual)), sort_rows(collect_tuples(expected))
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    return actual.num_rows
