"""Test the toxicity classifier's held-out precision and recall, feature scaling and edge cases."""

import math
import random
import zlib

import numpy as np
import pytest

from tests.llm.support import documents, generate_text
from tests.support import create_df, get_sample_folder, collect_tuples
from tillbook.llm import queries, toxicity

# Synthetic insults that mark a text as toxic in these tests.
TOXIC_TEXT = " grobnitz zwarflux grobnitz "


def labels(spark, rows):
    return create_df(spark, "doc_id bigint, toxic int", rows)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    texts = [
        generate_text(rng, 40) + TOXIC_TEXT * (n % 5 == 0) + generate_text(rng, 40)
        for n in range(200)
    ]
    docs = documents(
        spark, [*enumerate(texts), (200, None), (201, ""), (None, "x"), (0, texts[0])]
    )
    label_rows = [(n, int(n % 5 == 0)) for n in range(200)]
    edge_case_rows = [(200, 0), (201, 0), (3, None), (None, 1), (999, 1), (0, 1)]
    return toxicity.train_toxicity(docs, labels(spark, label_rows + edge_case_rows))


def test_held_out_sample_meets_precision_and_recall_thresholds(spark):
    sf_dir = get_sample_folder("sf0.1")
    scores_df = queries.toxicity_scores(spark, sf_dir)
    rows = scores_df.join(
        queries.read_table(spark, sf_dir, "labels"), "doc_id", "left"
    ).collect()
    assert len(rows) == queries.read_table(spark, sf_dir, "documents").count()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    eval_pairs = [
        (row.predicted, row.toxic)
        for row in rows
        if row.held_out and row.toxic is not None
    ]
    true_positives = eval_pairs.count((1, 1))
    assert true_positives / (true_positives + eval_pairs.count((1, 0))) >= 0.95
    assert true_positives / (true_positives + eval_pairs.count((0, 1))) >= 0.8


def test_edge_case_rows_are_scored_on_full_text(spark, model):
    rng = random.Random(2)
    clean_text = generate_text(rng, 40_000)
    toxic_suffix_text = clean_text + (generate_text(rng, 8) + TOXIC_TEXT) * 1500
    rows = [
        (1, None),
        (2, ""),
        (None, clean_text),
        (4, toxic_suffix_text),
        (4, toxic_suffix_text),
    ]
    docs = documents(spark, rows)
    (
        (null_score,),
        (empty_score,),
        (clean_score,),
        (toxic_score,),
        (duplicate_score,),
    ) = collect_tuples(docs.select(model.score("text")))
    assert (
        null_score == empty_score < 0.3
        and clean_score < 0.3 < toxic_score == duplicate_score
    )
    filtered_df = toxicity.drop_toxic(docs, model, 0.3)
    assert filtered_df.columns == docs.columns
    assert collect_tuples(filtered_df.select("doc_id", "score")) == [
        (1, "score"),
        (2, "score"),
        (None, "score"),
    ]
    assert toxicity.drop_toxic(docs.limit(0), model, 0.3).isEmpty()


def test_benign_words_do_not_mask_toxic_terms(spark):
    benign_text = " kindly regards "
    rows = [(n, f"{n} {TOXIC_TEXT if n % 2 else benign_text}") for n in range(60)]
    labels_df = labels(spark, [(n, n % 2) for n in range(60)])
    trained_model = toxicity.train_toxicity(documents(spark, rows), labels_df)
    docs = documents(spark, [(1, benign_text * 20), (2, benign_text * 20 + TOXIC_TEXT)])
    assert collect_tuples(
        toxicity.drop_toxic(docs, trained_model, 0.3).select("doc_id")
    ) == [(1,)]


def test_features_are_scaled_by_log_count_ratio(spark):
    # Both words have the same number of n-grams, so the classes are balanced.
    examples_df = create_df(
        spark, "text string, toxic boolean", [("ab", True), ("cd", False)] * 10
    )
    buckets, ratios = toxicity._select_ngram_features(examples_df, 100)
    (toxic_ngrams,) = toxicity._hash_ngrams("AB")
    signs = np.where(np.isin(buckets, toxic_ngrams), 1, -1)
    assert len(buckets) == 6 and ratios == pytest.approx(signs * math.log(11 / 1))


def test_blockwise_hashing_does_not_drop_or_duplicate_ngrams(monkeypatch):
    text = generate_text(random.Random(3), 50)
    (expected,) = toxicity._hash_ngrams(text)
    monkeypatch.setattr(toxicity, "_BLOCK_CHARS", 17)
    assert sorted(np.concatenate(list(toxicity._hash_ngrams(text)))) == sorted(expected)


@pytest.mark.parametrize(
    ("known", "expected"), [([], 0.1), ([(1, 1)], 0.55), ([(1, 1), (2, 0)], 1.1 / 3)]
)
def test_score_falls_back_to_class_prior_without_informative_features(
    spark, known, expected
):
    docs = documents(spark, [(1, "one"), (2, None)])
    trained_model = toxicity.train_toxicity(docs, labels(spark, known))
    assert (
        collect_tuples(docs.select(trained_model.score("text")))
        == [(pytest.approx(expected),)] * 2
    )
