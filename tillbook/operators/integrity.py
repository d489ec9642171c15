"""Data integrity operators for the model's rules. Checks return violations with a ``rule`` column."""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    expr,
    isnotnull,
    isnull,
    lit,
    stack,
    when,
)

from tillbook.model import MODEL, Field, Rule, TableSpec
from tillbook.operators.joins import (
    build_id_masks,
    skew_safe_join,
    union_all,
    with_found_flag,
)
from tillbook.session import run_concurrently
from tillbook.workspace import materialize, stage

TYPE_RULE = "values fit their types"
# A key with more rows than this is treated as a hot key rather than a normal redelivery.
HOT_KEY_ROW_THRESHOLD = 100
# Caps the hot key broadcast. Any remaining key has at most 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 10_000
# Foreign keys are named after the parent's key, so these columns identify the referenced row.
REFERENCE_COLUMNS = ["column_name", "id"]


def unique_key_rule_name(spec: TableSpec) -> str:
    """Return the name of a table's uniqueness rule."""
    return f"UNIQUE ({', '.join(spec.key)})"


def foreign_key_rule_name(field: Field) -> str:
    """Return the name of a foreign key rule."""
    return f"{field.name} IN {field.parent}"


def first_violated_rule(rules: Sequence[Rule]) -> Column:
    """Return the condition of the first rule a row violates, or null if all rules pass."""
    violations = [
        when(expr(f"NOT ({rule.condition})"), rule.condition) for rule in rules
    ]
    return coalesce(*violations, lit(None).cast("string"))


def find_violations(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per violation, adding ``rule``, ``column_name`` and ``value`` as a string.

    All rules are checked in one scan, and predicate pushdown can skip files with no violations.
    """
    check_structs = ", ".join(
        f"""named_struct('broken', NOT ({rule.condition}), 'position', {position},
            'column_name', '{rule.column}', 'value', CAST({rule.column} AS string))"""
        for position, rule in enumerate(rules)
    )
    return (
        df.filter(" OR ".join(f"NOT ({rule.condition})" for rule in rules))
        .selectExpr("*", f"inline(array({check_structs}))")
        .filter("broken")
        .withColumn("rule", lit([rule.condition for rule in rules])[col("position")])
        .drop("broken", "position")
    )


def _first_value_violation(spec: TableSpec) -> Column:
    return when(col("unreadable") != "", TYPE_RULE).otherwise(
        first_violated_rule(spec.rules())
    )


def find_invalid_values(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return prepared rows that fail parsing or a row-level rule, with their first violation."""
    return df.withColumn("rule", _first_value_violation(spec)).dropna(subset="rule")


def split_by_key_uniqueness(
    df: DataFrame, spec: TableSpec
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those with a unique key and those with a duplicated key.

    Finding duplicates shuffles only the keys. There are usually few, so Spark broadcasts them based
    on their measured size. The hottest keys always bypass the shuffle join: mass duplicates
    compress so well that adaptive query execution (AQE) would not detect the skew.
    """
    duplicate_keys = stage(df.groupBy(*spec.key).count().filter("count > 1"))
    (max_count,) = duplicate_keys.agg(F.max("count")).first()
    if max_count is None:
        return df, df.limit(0)
    skewed_df = df.limit(0)
    if max_count > HOT_KEY_ROW_THRESHOLD:
        hot_keys = broadcast(
            duplicate_keys.orderBy(desc("count"), *spec.key).limit(MAX_HOT_KEYS)
        )
        skewed_df, df = (
            df.join(hot_keys, spec.key, how) for how in ("left_semi", "left_anti")
        )
    duplicates_df = skew_safe_join(
        df, duplicate_keys, spec.key, "left_semi"
    ).unionByName(skewed_df)
    return skew_safe_join(df, duplicate_keys, spec.key, "left_anti"), duplicates_df


def find_duplicate_key_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return all rows with a duplicated key, including the first occurrence."""
    _, duplicates_df = split_by_key_uniqueness(df, spec)
    return duplicates_df.withColumn("rule", lit(unique_key_rule_name(spec)))


def count_key_variants(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Count the total rows (``row_count``) and distinct rows (``variants``) for each key."""
    distinct_df = df.groupBy(*df.columns).count()
    counts = [F.sum("count").alias("row_count"), count("*").alias("variants")]
    return distinct_df.groupBy(*spec.key).agg(*counts)


def orphans(df: DataFrame, field: Field, parent_ids: DataFrame) -> DataFrame:
    """Return rows whose non-null foreign key is missing from the single-column ``parent_ids``."""
    parent_keys = parent_ids.toDF(field.name).distinct()
    orphans_df = skew_safe_join(
        df.filter(isnotnull(field.name)), parent_keys, field.name, "left_anti"
    )
    return orphans_df.withColumn("rule", lit(foreign_key_rule_name(field)))


def select_with_row_key(
    df: DataFrame, spec: TableSpec, *columns: Column | str
) -> DataFrame:
    """Select ``table_name``, ``row_key`` and the given columns.

    If ``df`` has no ``row_key``, it is built by concatenating the key columns with ``:``.
    """
    key = ["row_key"] if "row_key" in df.columns else spec.key
    id_columns = [
        lit(spec.name).alias("table_name"),
        concat_ws(":", *key).alias("row_key"),
    ]
    return df.select(*id_columns, *columns)


def get_foreign_key_references(tables: Mapping[TableSpec, DataFrame]) -> DataFrame:
    """Unpivot non-null foreign keys to :func:`select_with_row_key` format in one scan per table."""

    def unpivot_keys(spec: TableSpec) -> Column:
        pairs = ", ".join(
            f"'{field.name}', {field.name}" for field in spec.foreign_keys
        )
        return expr(f"stack({len(spec.foreign_keys)}, {pairs}) AS (column_name, id)")

    children = [spec for spec in tables if spec.foreign_keys]
    return union_all(
        select_with_row_key(tables[s], s, unpivot_keys(s)) for s in children
    ).dropna(subset="id")


def get_parent_keys(tables: Mapping[TableSpec, DataFrame]) -> DataFrame:
    """Return the key of every row in the referenced tables as :data:`REFERENCE_COLUMNS`."""
    parents = dict.fromkeys(
        MODEL[field.parent] for spec in tables for field in spec.foreign_keys
    )
    return union_all(
        tables[spec].selectExpr(
            f"'{spec.key[0]}' AS column_name", f"{spec.key[0]} AS id"
        )
        for spec in parents
    )


def get_parent_specs(specs: Iterable[TableSpec]) -> set[TableSpec]:
    """Return the tables referenced by any foreign key in ``specs``."""
    return {MODEL[field.parent] for spec in specs for field in spec.foreign_keys}


def build_key_masks(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Encode a parent table's ids as bitmasks, staged so that Spark knows their actual size."""
    return stage(build_id_masks(df, col(spec.key[0])))


def build_all_key_masks(
    spark: SparkSession,
    get_table: Callable[[TableSpec], DataFrame],
    parents: Iterable[TableSpec],
) -> dict[TableSpec, DataFrame]:
    """Run :func:`build_key_masks` for several tables concurrently."""
    return run_concurrently(
        spark, lambda spec: build_key_masks(get_table(spec), spec), parents
    )


def with_missing_parent(
    df: DataFrame, spec: TableSpec, parent_ids: Mapping[TableSpec, DataFrame]
) -> DataFrame:
    """Add ``missing_parent``: the rule name of the first unresolved foreign key, or null.

    ``parent_ids`` maps tables to their distinct ids, either as a single column or as the output of
    :func:`build_key_masks`, which is much smaller for a full table. Other parents are not checked.
    """
    df = df.withColumn("missing_parent", lit(None).cast("string"))
    # The main parent is declared first and joined last, so rows stay clustered by its key.
    for field in reversed(spec.foreign_keys):
        if (ids := parent_ids.get(MODEL[field.parent])) is not None:
            if "_mask" in ids.columns:
                df = with_found_flag(df, col(field.name), ids)
            else:
                parent_keys = ids.toDF(field.name).withColumn("_found", lit(True))
                df = skew_safe_join(df, parent_keys, field.name, "left")
            violation = coalesce(
                when(isnull("_found"), foreign_key_rule_name(field)), "missing_parent"
            )
            df = df.withColumn("missing_parent", violation).drop("_found")
    return df


def mark_as_unique(df: DataFrame) -> DataFrame:
    """Add the :func:`deduplicate_with_counts` columns to rows known to have unique keys."""
    return df.withColumns({"copies": lit(0).cast("bigint"), "contested": lit(False)})


def deduplicate_with_counts(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Deduplicate rows, counting extra ``copies`` and flagging key conflicts as ``contested``.

    Only rows with duplicated keys are compared; the rest pass through in order.
    """
    unique_df, duplicates_df = split_by_key_uniqueness(df, spec)
    variants = materialize(
        duplicates_df.groupBy(*df.columns).agg((count("*") - 1).alias("copies"))
    )
    conflict_flags = variants.groupBy(*spec.key).agg(
        (count("*") > 1).alias("contested")
    )
    return mark_as_unique(unique_df).unionByName(
        skew_safe_join(variants, conflict_flags, spec.key)
    )


def find_key_violations(
    df: DataFrame, spec: TableSpec, ids: Mapping[str, DataFrame]
) -> DataFrame:
    """Return key conflicts from :func:`deduplicate_with_counts` and rows with no parent in ``ids``."""
    keys = df.filter("contested").select(*spec.key).distinct()
    conflicts = keys.withColumn("rule", lit(unique_key_rule_name(spec)))
    foreign_keys = [field for field in spec.foreign_keys if field.parent in ids]
    return union_all(
        [conflicts, *(orphans(df, field, ids[field.parent]) for field in foreign_keys)]
    )


def classify(
    df: DataFrame, spec: TableSpec, parent_ids: Mapping[TableSpec, DataFrame]
) -> DataFrame:
    """Label prepared, deduplicated rows with ``verdict``, ``rule`` and ``row_count``.

    Each row from :func:`deduplicate_with_counts` gets the first matching verdict: ``bad_value`` if
    it violates a row-level rule, ``bad_key`` if a different row has the same key, ``orphan`` if a
    parent is missing, or ``loaded`` otherwise. Duplicated rows get a second entry that counts
    their extra ``copies``.
    """
    violations = {
        "bad_value": _first_value_violation(spec),
        "bad_key": when(col("contested"), unique_key_rule_name(spec)),
        "orphan": col("missing_parent"),
    }
    verdict = coalesce(
        *(when(isnotnull(name), name) for name in violations), lit("loaded")
    )
    verdict_entry = (verdict, coalesce(*violations), lit(1).cast("bigint"))
    copies_entry = (lit("copies"), lit(unique_key_rule_name(spec)), "copies")
    entries = stack(lit(2), *verdict_entry, *copies_entry).alias(
        "verdict", "rule", "row_count"
    )
    checked_df = with_missing_parent(df, spec, parent_ids).withColumns(violations)
    table_name = lit(spec.name).alias("table_name")
    classified_df = checked_df.select(
        table_name, *spec.schema.names, "unreadable", entries
    )
    return classified_df.filter("row_count > 0")
