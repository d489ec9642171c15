"""SparkSession configuration, session utilities and concurrent job submission."""

import contextlib
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

# These settings affect performance only, not results.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Beyond 2,000 partitions Spark averages shuffle block sizes, which would hide a hot key.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A load runs hundreds of stages; the default cache is too small to keep their compiled code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows down building a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
MAX_CONCURRENT_JOBS = 16


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with :data:`SETTINGS`, which ``settings`` can extend or override.

    If ``master`` is omitted, the one set by ``spark-submit`` is used.
    """
    builder = SparkSession.builder.appName("tillbook").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def create_child_session(
    spark: SparkSession, defaults: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a session whose temporary views and settings are isolated from the caller's.

    It inherits the caller's SQL settings and uses ``defaults`` for any the caller has not set.
    """
    child = spark.newSession()
    inherited_conf = child.conf.getAll
    for name, value in {**(defaults or {}), **spark.conf.getAll}.items():
        if inherited_conf.get(name) != value:
            # Application-level settings cannot be set on a session and already apply to it.
            with contextlib.suppress(AnalysisException):
                child.conf.set(name, value)
    return child


def rebind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Rebind ``df`` to ``spark``, another session in the same application."""
    view = f"handover_{uuid.uuid4().hex}"
    df.createGlobalTempView(view)
    try:
        return spark.table(f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}")
    finally:
        spark.catalog.dropGlobalTempView(view)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(*null_columns).limit(0)


def run_concurrently(spark: SparkSession, job: Callable, items: Iterable) -> dict:
    """Run one Spark job per item concurrently, so that small tables don't leave the cluster idle.

    Returns the results keyed by item. A failure is raised only after all jobs have finished.
    """
    return run_with_dependencies(spark, lambda item, _: job(item), items)


def run_with_dependencies(spark: SparkSession, job: Callable, items: Iterable) -> dict:
    """Like :func:`run_concurrently`, but for jobs that depend on the results of earlier items.

    ``job`` also receives the futures of all preceding items, and waits only for those it needs.
    """
    futures = {}
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        for item in items:
            futures[item] = pool.submit(
                inheritable_thread_target(spark)(job), item, dict(futures)
            )
    return {item: future.result() for item, future in futures.items()}
