"""Test suffix arrays and exact substring deduplication against brute-force references."""

import hashlib
import random
from collections import Counter
from itertools import compress, groupby

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    documents,
    generate_text,
    read_document_texts,
    write_corpus,
)
from tests.support import get_sample_folder, collect_tuples
from tillbook.llm import queries
from tillbook.llm.repeated_bytes import remove_repeated_bytes
from tillbook.llm.suffix_array import build_suffix_array


def brute_force_dedup(rows, min_length):
    """Yield each document's ID, size in bytes, number of removed spans and remaining bytes."""
    encoded_texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        data[i : i + min_length] for data in encoded_texts for i in range(len(data))
    )
    for (doc_id, _), data in zip(rows, encoded_texts):
        keep_mask = [True] * len(data)
        for i in range(len(data) - min_length + 1):
            if counts[data[i : i + min_length]] > 1:
                keep_mask[i : i + min_length] = [False] * min_length
        num_spans = sum(not keep for keep, _ in groupby(keep_mask))
        yield doc_id, len(data), num_spans, bytes(compress(data, keep_mask))


def assert_matches_brute_force(spark, rows, min_length, **options):
    deduplicated_df = remove_repeated_bytes(
        documents(spark, rows), min_length, **options
    )
    actual_df = deduplicated_df.selectExpr("doc_id", "n_bytes", "size(spans)", "kept")
    assert Counter(collect_tuples(actual_df)) == Counter(
        brute_force_dedup(rows, min_length)
    )


@given(
    st.one_of(st.binary(), st.text("ab\0", max_size=200).map(str.encode)),
    st.integers(1, 4),
)
def test_suffix_array_sorts_all_suffixes(pattern, repeats):
    text = pattern * repeats
    assert build_suffix_array(text).tolist() == sorted(
        range(len(text)), key=lambda i: text[i:]
    )


@pytest.mark.parametrize(("length", "part_bytes"), [(1, 10**6), (13, 10**6), (12, 100)])
def test_random_texts_with_many_repeats_match_brute_force(spark, length, part_bytes):
    rng = random.Random(length)
    rows = [(n, "".join(rng.choices("ab", k=rng.randrange(90)))) for n in range(60)]
    assert_matches_brute_force(
        spark, [*rows, (60, "xyz")], length, part_bytes=part_bytes
    )


def test_edge_cases_and_heavily_duplicated_passage_match_brute_force(cluster_like):
    rng = random.Random(1)
    passage = generate_text(rng, 30)
    long_text = generate_text(rng, 12_000)
    duplicate_text = generate_text(rng, 40)
    texts = [
        generate_text(rng, 9) + passage[n % 7 :] * (n % 3 == 0) + generate_text(rng, 9)
        for n in range(300)
    ]
    # Substrings that repeat only across document boundaries, and runs at the length threshold.
    texts += ["<" * 25, ">" * 25, "<" * 25 + ">" * 25, "é" * 25, "ñ" * 26, "z" * 70_000]
    texts += [None, "", long_text, f"{long_text[:40_000]}!{long_text[40_000:]}"]
    edge_case_rows = [
        (None, duplicate_text),
        (None, generate_text(rng, 40)),
        (-1, duplicate_text),
    ]
    edge_case_rows += [(5, generate_text(rng, 40)), (1, texts[1])]
    assert_matches_brute_force(
        cluster_like, [*enumerate(texts), *edge_case_rows], 50, part_bytes=4000
    )


def test_empty_input_returns_no_rows(spark):
    assert_matches_brute_force(spark, [], 400)


def test_sample_matches_brute_force(spark):
    sf_dir = get_sample_folder("sf0.001")
    rows = read_document_texts(spark, sf_dir)
    expected = [
        (
            doc_id,
            size,
            size - len(remaining),
            num_spans,
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, size, num_spans, remaining in brute_force_dedup(rows, 400)
    ]
    assert any(row[2] for row in expected)
    assert sorted(
        collect_tuples(queries.repeated_byte_removal(spark, sf_dir))
    ) == sorted(expected)


def test_returns_deduplicated_text_with_removal_counts(spark, tmp_path):
    rng = random.Random(2)
    long_text, short_text = (
        generate_text(rng, 90).encode("ascii", "ignore").decode()[:n]
        for n in (400, 399)
    )
    # "é" and "è" share their first UTF-8 byte, so the duplicate span ends mid-character.
    texts = [
        f"<{long_text}>",
        f"({long_text}é)",
        f"[{long_text}è]",
        f"<{short_text}>",
        f"({short_text})",
        "ñ",
        None,
    ]
    expected_texts = ["<>", "(�)", "[�]", f"<{short_text}>", f"({short_text})", "ñ", ""]
    rows = list(enumerate(texts))
    sf_dir = write_corpus(tmp_path, [(*row, "web") for row in rows], [])
    expected = [
        (
            doc_id,
            size,
            size - len(remaining),
            num_spans,
            hashlib.sha256(remaining).hexdigest(),
            text,
        )
        for (doc_id, size, num_spans, remaining), text in zip(
            brute_force_dedup(rows, 400), expected_texts, strict=True
        )
    ]
    assert (
        sorted(collect_tuples(queries.texts_without_repeated_bytes(spark, sf_dir)))
        == expected
    )
