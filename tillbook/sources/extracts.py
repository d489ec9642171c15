"""Parquet extracts of the operational tables: one ``<table>.parquet`` file or directory each."""

from urllib.parse import quote, unquote

from py4j.protocol import Py4JJavaError
from pyarrow.fs import FileSystem
from pyarrow.parquet import read_schema
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, udf

from tillbook.model import TableSpec
from tillbook.sources.files import Location


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from an extract or has the wrong type."""

    def __init__(self, table: str, column: str, reason: str):
        super().__init__(f"{table}.{column} {reason}")
        self.table = table
        self.column = column


def extract_path(extracts_dir: str, table_name: str) -> str:
    """Return the path of a table's extract in ``extracts_dir``."""
    return f"{str(extracts_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, extracts_dir: str, spec: TableSpec) -> DataFrame:
    """Read an extract with its declared schema, without inference, filtering or trimming."""
    return spark.read.schema(spec.schema).parquet(extract_path(extracts_dir, spec.name))


def verify_schema(spark: SparkSession, extracts_dir: str, spec: TableSpec) -> None:
    """Raise :class:`SchemaMismatch` unless every Parquet footer contains the declared columns.

    No rows are read. Schema merging detects wrong types, but not columns missing from only some
    files. For a directory, tasks therefore also check each footer, and the first file confirmed as
    invalid is reported. On file systems that Arrow cannot open, this runs one small Spark job per
    file.
    """
    path = extract_path(extracts_dir, spec.name)
    expected_columns = set(spec.schema.names)
    _verify_footers(spark, [path], spec)
    if Location(spark, path).is_file():
        return

    @udf("boolean", useArrow=False)
    def has_all_columns(file_path: str) -> bool:
        uri = quote(file_path.replace("s3a://", "s3://"), safe=":/@")
        try:
            fs, fs_path = FileSystem.from_uri(uri)
            return expected_columns <= set(read_schema(fs_path, filesystem=fs).names)
        except (OSError, ValueError):
            return False

    unverified_df = (
        spark.read.format("binaryFile")
        .load(path)
        .select("path")
        .filter(~has_all_columns("path"))
    )
    last_path = ""
    while row := unverified_df.filter(col("path") > last_path).orderBy("path").first():
        last_path = row.path
        _verify_footers(spark, [last_path], spec)


def _verify_footers(spark: SparkSession, paths: list[str], spec: TableSpec) -> None:
    try:
        actual_types = dict(
            spark.read.option("mergeSchema", True).parquet(*paths).dtypes
        )
    except (PySparkException, Py4JJavaError) as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
        # The files have conflicting types. Bisect the list to isolate a mismatch to report.
        files = list(
            map(unquote, spark.read.schema(spec.schema).parquet(*paths).inputFiles())
        )
        _verify_footers(spark, files[: len(files) // 2], spec)
        _verify_footers(spark, files[len(files) // 2 :], spec)
        return
    for field in spec.schema:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            raise SchemaMismatch(spec.name, field.name, f"is missing from {paths[0]}")
        if actual_types[field.name] != expected_type:
            raise SchemaMismatch(
                spec.name,
                field.name,
                f"is {actual_types[field.name]}, not {expected_type}",
            )
