"""Test SimHash fingerprints and connected components against an all-pairs reference."""

import random
import re
import string
from itertools import combinations

import pytest
import xxhash

from tests.llm.support import documents, generate_text, read_document_texts
from tests.support import create_df, sort_rows, get_sample_folder, collect_tuples
from tillbook.llm import queries, simhash

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [f"{xxhash.xxh64_intdigest(shingle, 42):064b}" for shingle in shingles]
    bits = [str(int(2 * column.count("1") > len(hashes))) for column in zip(*hashes)]
    return int("".join(bits) or "0", 2)


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def test_fingerprints_match_reference_on_edge_cases(spark):
    texts = [
        None,
        "",
        " \n",
        "One",
        "ÉÄ Two\vWords",
        "a b c d",
        "a\u00a0b c d e",
        "x y " * 40_000,
    ]
    actual_df = documents(spark, enumerate(texts)).select(
        simhash.fingerprint("text", 3)
    )
    assert [value % 2**64 for (value,) in collect_tuples(actual_df)] == list(
        map(plain_fingerprint, texts)
    )


@pytest.mark.parametrize("max_distance", [0, 3, 4, 7])
def test_edges_produce_same_components_as_all_pairs(spark, max_distance):
    rng = random.Random(max_distance)
    centres = [rng.getrandbits(64) for _ in range(30)]
    fingerprints = {
        (centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5))))
        - 2**63
        for centre in centres * 8 + centres[:1] * 150
    }
    fingerprints_df = create_df(
        spark, "fingerprint bigint", [(value,) for value in fingerprints]
    )
    edges = collect_tuples(
        simhash.find_near_duplicate_edges(fingerprints_df, max_distance, slice_size=16)
    )
    reference_edges = [
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= max_distance
    ]
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, reference_edges
    )


def test_keeps_one_row_per_near_duplicate_group(cluster_like):
    rng = random.Random(5)
    base_text, hot_text, duplicate_text, null_id_text = (
        generate_text(rng, num_words) for num_words in (8000, 20, 20, 20)
    )
    rows = [
        (3, base_text),
        (2, f"{base_text} more"),
        (None, base_text.replace("k", "K")),
        (4, duplicate_text),
        (4, duplicate_text),
    ]
    rows += [
        (5, None),
        (6, ""),
        (None, null_id_text),
        *((n, hot_text) for n in range(10, 200)),
    ]
    docs = documents(cluster_like, rows)
    groups_df = simhash.find_near_duplicate_groups(docs).filter(
        "doc_id IS NULL OR doc_id < 12"
    )
    expected_groups = [
        (2, 2),
        (3, 2),
        (None, 2),
        (4, 4),
        (4, 4),
        (5, 5),
        (6, 5),
        (None, None),
        (10, 10),
    ]
    assert sort_rows(collect_tuples(groups_df.drop("fingerprint"))) == sort_rows(
        [*expected_groups, (11, 10)]
    )
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected_rows = [
        (None, null_id_text),
        rows[1],
        (4, duplicate_text),
        (5, None),
        (10, hot_text),
    ]
    assert (
        sort_rows(collect_tuples(deduplicated_df.select("doc_id", "text")))
        == expected_rows
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).isEmpty()


def test_sample_matches_all_pairs_reference(spark):
    sf_dir = get_sample_folder("sf0.01")
    rows = read_document_texts(spark, sf_dir)
    fingerprints = {doc_id: plain_fingerprint(text) for doc_id, text in rows}
    reference_edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 3
    ]
    assert reference_edges
    components = find_connected_components(fingerprints, reference_edges)
    expected = [
        (doc_id, f"{value:016x}", components[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert sorted(collect_tuples(queries.simhash_components(spark, sf_dir))) == sorted(
        expected
    )
