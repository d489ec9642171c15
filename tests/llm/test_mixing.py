"""Test source mixing against a sort-based reference that iteratively redistributes excess budget."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.llm.support import add_conflicting_columns
from tests.support import (
    get_executed_plan,
    create_df,
    get_sample_folder,
    collect_tuples,
)
from tillbook.llm import mixing, queries

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"


def compute_expected_targets(sizes, budget):
    """Return each source's target using cyclic weights 1, 2, 3, capped at three times its size."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: i % 3 + 1 for i, source in enumerate(sources)}
    targets = {}
    while weights:
        scale = (budget * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = [
            source for source in weights if scale * weights[source] > 3 * sizes[source]
        ]
        for source in capped or list(weights):
            targets[source] = min(3 * sizes[source], scale * weights.pop(source))
    return targets


def test_word_count_splits_on_ascii_whitespace_only(spark):
    texts = [
        None,
        "",
        " \t",
        "a\vb\fc\r\nd",
        "one\u00a0word\u2003still",
        "x " * 200_000,
    ]
    counts_df = create_df(spark, "text string", [(text,) for text in texts]).select(
        mixing.word_count()
    )
    assert collect_tuples(counts_df) == [(0,), (0,), (0,), (4,), (1,), (200_000,)]


def test_threshold_sampling_matches_sorting_and_is_monotonic_in_budget(cluster_like):
    rng = random.Random(1)
    sources = ["hot"] * 12 + [None, None, "", "\U0001f6d2", "～", "b"]
    rows = [(n, "w " * rng.randint(1, 9), rng.choice(sources)) for n in range(6000)]
    rows += [(-1, None, "blank"), (-2, "a b", "tiny"), (None, "a b c", "b"), rows[0]]
    sizes_df = mixing.measure(
        add_conflicting_columns(create_df(cluster_like, DOCUMENTS_SCHEMA, rows)),
        mixing.word_count(),
    )
    budgets = (0.1, 1.0, 4.0)
    plan = mixing.plan_mix(
        sizes_df, mixing.assign_cyclic_weights(sizes_df, (1, 2, 3)), budgets
    )
    source_sizes = dict(collect_tuples(sizes_df.groupBy("source").sum("size")))
    previous_copies = Counter()
    for budget in budgets:
        targets = compute_expected_targets(source_sizes, budget)
        copy_counts = mixing.count_copies(sizes_df, plan, budget)
        copy_counts = copy_counts.select(
            mixing._sampling_hash("row.doc_id", lit(0)), "row.*", "target", "copies"
        )
        copy_counts = sorted(copy_counts.collect(), key=lambda row: row[0])
        assert len(copy_counts) == len(rows)
        for source, target in targets.items():
            source_rows = [row for row in copy_counts if row.source == source]
            copies = [row.copies for row in source_rows]
            assert source_rows[0].target == pytest.approx(target)
            assert copies == sorted(copies, reverse=True) and copies[0] <= min(
                copies[-1] + 1, 3
            )
            sampled_size = sum(row.size * row.copies for row in source_rows)
            assert (
                abs(sampled_size - target) <= max(row.size for row in source_rows) / 2
            )
        current_copies = Counter({row.doc_id: row.copies for row in copy_counts})
        assert previous_copies <= current_copies
        previous_copies = current_copies


def test_upsampling_preserves_all_columns(spark):
    rows = [(1, "a b", "twice"), (2, "a", "unweighted"), (3, "a", "negative")]
    docs = add_conflicting_columns(create_df(spark, DOCUMENTS_SCHEMA, rows))
    weights_df = create_df(
        spark, "source string, weight int", [("twice", 1), ("negative", -1), ("x", 5)]
    )
    plan = mixing.plan_mix(mixing.measure(docs, mixing.word_count()), weights_df)
    mixed_df = mixing.apply_mix(docs, plan)
    assert mixed_df.columns == docs.columns
    assert collect_tuples(mixed_df) == collect_tuples(docs.filter("doc_id = 1")) * 2


def test_sample_mix_meets_targets_without_python_udfs_or_sorts(spark):
    mix_df = queries.source_mix(spark, get_sample_folder("sf0.01"))
    assert not [
        name
        for name in ("Python", "Arrow", "Sort")
        if name in get_executed_plan(mix_df)
    ]
    source_stats = (
        mix_df.groupBy("source_size", "target")
        .agg(F.sum("taken"), F.max("size"))
        .collect()
    )
    assert sum(row.target for row in source_stats) == pytest.approx(
        sum(row[0] for row in source_stats)
    )
    assert all(
        abs(sampled_size - target) <= max_size / 2
        for _, target, sampled_size, max_size in source_stats
    )


def test_empty_input_returns_empty_mix(spark):
    docs = create_df(spark, DOCUMENTS_SCHEMA, [])
    assert mixing.apply_mix(
        docs, queries.build_corpus_mix_plan(mixing.measure(docs, lit(1)))
    ).isEmpty()
