"""Mix sources to target weights by hash-based sampling, using only DataFrame functions.

Each document has a deterministic sampling hash of its id (``draw``). A source's target is met by
full passes over the source plus the documents whose hash is below a threshold. The threshold is
found from a histogram of sizes bucketed by hash prefix; only the bucket containing the target is
refined further. Documents are never sorted, and the mix for a budget is a superset of the mix for
any smaller budget.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    lit,
    map_from_arrays,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    xxhash64,
)

from tillbook.operators.joins import union_all
from tillbook.operators.ordering import (
    group_sum,
    over_ordered_groups,
    rank,
    running_sum,
)
from tillbook.workspace import stage

_HASH_BITS = 60
_BUCKET_BITS = 10


def word_count(text: Column | str = "text") -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    num_words = regexp_count(text, lit(r"[^\x20\x09-\x0D]+"))
    return coalesce(num_words, lit(0)).cast("bigint")


def measure(docs: DataFrame, size: Column) -> DataFrame:
    """Stage ``doc_id``, ``source`` and ``size`` in a scratch table so text is read only once."""
    return stage(
        docs.select(col("doc_id").cast("bigint"), "source", size.alias("size"))
    )


def assign_cyclic_weights(sizes: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources = stage(sizes.select("source").distinct())
    ranked = over_ordered_groups(sources, [], [asc_nulls_last("source")], place=rank())
    weight = lit(list(map(float, weights)))[
        ((col("place") - 1) % len(weights)).cast("int")
    ]
    return ranked.select("source", weight.alias("weight"))


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float] = (1.0,),
    max_passes: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Build the sampling plan for :func:`count_copies`, with one row per source and budget.

    ``sizes`` is the output of :func:`measure`, and ``weights`` has ``source`` and ``weight``. A
    budget is a multiple of the corpus size and is allocated to sources by weight. Each ``target``
    is capped at ``max_passes`` times the ``source_size``, with the excess redistributed to the
    other sources. A source's sampled size is within half a document of its target.

    Null is treated as a regular source. Sources with no positive weight or of size 0 are not
    sampled. Rows with the same id, including null, are sampled together. Empty input returns no
    rows.
    """
    targets = stage(_compute_targets(sizes, weights, budgets, max_passes))
    hashed = sizes.select(
        "source", "size", _sampling_hash("doc_id", lit(seed)).alias("draw")
    )
    plan = _join_on_source(
        targets, _find_sampling_thresholds(hashed, targets), "left", also_on="budget"
    )
    return stage(
        plan.drop("rest").fillna({"threshold": 0}).withColumn("seed", lit(seed))
    )


def count_copies(df: DataFrame, plan: DataFrame, budget: float = 1.0) -> DataFrame:
    """Return each row as the struct ``row``, with ``source_size``, ``target`` and ``copies``.

    ``df`` must have ``doc_id`` and ``source``. The plan's measured size determines the join
    strategy. If it is too large to broadcast, adaptive query execution splits skewed sources.
    """
    nested = df.select(struct("*").alias("row"), "source")
    joined = _join_on_source(nested, plan.filter(col("budget") == budget))
    is_sampled = _sampling_hash("row.doc_id", col("seed")) < col("threshold")
    copies = (col("passes") + is_sampled.cast("int")).alias("copies")
    return joined.select("row", "source_size", "target", copies)


def apply_mix(docs: DataFrame, plan: DataFrame, budget: float = 1.0) -> DataFrame:
    """Emit each document as many times as the plan specifies, preserving all columns."""
    repeats = explode(array_repeat(lit(True), col("copies").cast("int")))
    return count_copies(docs, plan, budget).select("row", repeats).select("row.*")


def _sampling_hash(id_col: str, seed: Column) -> Column:
    return shiftrightunsigned(
        xxhash64(seed, col(id_col).cast("bigint")), 64 - _HASH_BITS
    )


def _join_on_source(
    left: DataFrame, right: DataFrame, how: str = "inner", also_on: str | None = None
) -> DataFrame:
    """Perform a null-safe join on ``source`` and an optional second join key, ``also_on``."""
    aliases = {key: f"other_{key}" for key in ("source", also_on) if key}
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def _compute_targets(
    sizes: DataFrame, weights: DataFrame, budgets: Sequence[float], max_passes: int
) -> DataFrame:
    """Compute each source's ``target`` per ``budget``, as full ``passes`` and remainder ``rest``.

    Uses water-filling: a target is the source's weight times a common level, limited by its cap.
    Sources saturate in order of cap / weight. Assuming that only the sources before a given one are
    capped yields a lower bound on the level, and the highest of these bounds is the true level.
    """
    sources = stage(
        union_all([sizes.select("source", "size"), weights.select("source", "weight")])
        .groupBy("source")
        .agg(
            coalesce(F.sum("size"), lit(0)).alias("source_size"),
            greatest(F.max("weight").cast("double"), lit(0.0)).alias("weight"),
        )
        .withColumn("cap", col("source_size") * max_passes)
    )
    running_totals = over_ordered_groups(
        sources,
        [],
        [try_divide("cap", "weight").asc_nulls_last(), "source"],
        caps=running_sum("cap"),
        weights=running_sum("weight"),
        all_weights=group_sum("weight"),
        corpus=group_sum("source_size"),
    )
    budgets = sorted(set(map(float, budgets)))
    uncapped_weight = expr("all_weights - weights + weight")
    levels = [
        F.max((col("corpus") * b - expr("caps - cap")) / uncapped_weight)
        for b in budgets
    ]
    levels = [
        level or 0.0
        for level in running_totals.filter("weight > 0").agg(*levels).first()
    ]
    budget_levels = explode(map_from_arrays(lit(budgets), lit(levels)))
    return (
        sources.select("*", budget_levels.alias("budget", "level"))
        .withColumn("target", expr("least(double(cap), level * weight)"))
        .withColumn("passes", expr("floor(target / greatest(source_size, 1))"))
        .withColumn("rest", expr("target - passes * source_size"))
        .drop("weight", "cap", "level")
    )


def _find_sampling_thresholds(hashed: DataFrame, targets: DataFrame) -> DataFrame:
    """Find the ``threshold`` per source and budget whose sampled size is closest to ``rest``.

    Each iteration splits the unresolved buckets on the next hash bits. A bucket with one distinct
    hash resolves the threshold: that document is included if at least half of it fits.
    """
    unresolved = targets.filter("rest > 0").selectExpr(
        "source", "budget", "rest", "0L AS parent"
    )
    resolved = []
    for shift in range(_HASH_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        candidates = hashed.withColumn(
            "parent", shiftright("draw", shift + _BUCKET_BITS)
        )
        if resolved:
            candidates = _join_on_source(
                candidates, unresolved, "left_semi", also_on="parent"
            )
        histogram = candidates.groupBy(
            "source", "parent", shiftright("draw", shift).alias("bucket")
        )
        histogram = histogram.agg(
            F.sum("size").alias("size"),
            F.min("draw").alias("low"),
            F.max("draw").alias("high"),
        )
        # Each window partition has only one row per bucket, regardless of source size.
        running_size = F.sum("size").over(
            Window.partitionBy("source", "budget").orderBy("bucket")
        )
        boundaries = stage(
            _join_on_source(histogram, unresolved, also_on="parent")
            .withColumn("rest", col("rest") - (running_size - col("size")))
            .filter("rest >= 0 AND rest < size")
        )
        threshold = expr("low + int(2 * rest >= size)").alias("threshold")
        resolved.append(
            boundaries.filter("low = high").select("source", "budget", threshold)
        )
        unresolved = boundaries.filter("low < high")
        unresolved = unresolved.selectExpr(
            "source", "budget", "rest", "bucket AS parent"
        )
        if unresolved.isEmpty():
            break
    return union_all(resolved)
