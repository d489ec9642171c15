"""Test column generation and the lossless round trip of token IDs through sequence packing."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    documents,
    generate_text,
    read_document_texts,
    encode_reference_ids,
    add_conflicting_columns,
)
from tests.support import create_df, get_sample_folder, collect_tuples
from tillbook.llm import cutting_stock, packing, queries


def count_bins(plan):
    return sum(num_bins for _, num_bins in plan)


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 1000, 10**11]), min_size=1, max_size=30)
)
def test_bin_plan_meets_demand_exactly(counts):
    demand = np.array([0, *counts])
    plan = cutting_stock.plan_bins(demand)
    assert (sum(num_bins * pattern for pattern, num_bins in plan) == demand).all()
    assert all(
        0 < pattern @ np.arange(len(demand)) <= len(counts) for pattern, _ in plan
    )
    assert all(num_bins > 0 and pattern.min() >= 0 for pattern, num_bins in plan)


def test_column_generation_uses_fewer_bins_than_first_fit_decreasing(spark):
    # Textbook worst case for first-fit decreasing, which uses 11 bins for every 9 in the optimum.
    demand = np.zeros(101, np.int64)
    demand[[51, 27, 26, 23]] = [60, 60, 60, 120]
    assert count_bins(cutting_stock.first_fit_decreasing(demand)) == 110
    assert cutting_stock.solve_lp_relaxation(demand)[1].sum() == pytest.approx(90)
    lengths = np.repeat(np.arange(101), demand).tolist()
    chunks_df = add_conflicting_columns(
        create_df(spark, "doc_id bigint, n bigint", enumerate(lengths))
    )
    chunks_df = chunks_df.drop("start", "length").selectExpr(
        "*", "0 AS start", "n AS length"
    )
    packed_df = packing.assign_to_sequences(chunks_df, 100)
    assert set(packed_df.columns) == set(chunks_df.columns)
    sequence_lengths = collect_tuples(packed_df.groupBy("sequence_id").sum("length"))
    assert sorted(sequence_lengths) == [(sequence_id, 100) for sequence_id in range(90)]


def test_sequences_contain_every_token_exactly_once(cluster_like):
    rng = random.Random(1)
    rows = [(n, "same length" if n % 3 else generate_text(rng, n)) for n in range(200)]
    rows += [
        (None, "no id"),
        (-1, None),
        (-2, ""),
        (-3, generate_text(rng, 20_000)),
        rows[99],
    ]
    tokenizer_path = queries.get_tokenizer_path(queries.PACKING_TOKENIZER)
    packed_df = packing.pack_documents(
        documents(cluster_like, rows), tokenizer_path, 2, 1000
    )
    sequences = {
        row.sequence_id: row
        for row in packing.assemble_sequences(packed_df, 1000).collect()
    }
    actual = Counter()
    for chunk in packed_df.collect():
        packed_ids = np.frombuffer(sequences[chunk.sequence_id].ids, "<u4")[
            chunk.offset :
        ]
        actual[
            chunk.doc_id,
            chunk.start,
            chunk.doc_tokens,
            *packed_ids[: chunk.length].tolist(),
        ] += 1
    expected_ids = encode_reference_ids(
        queries.PACKING_TOKENIZER, (text for _, text in rows), 2
    )
    assert actual == Counter(
        (doc_id, start, len(ids), *ids[start : start + 1000])
        for (doc_id, _), ids in zip(rows, expected_ids)
        for start in range(0, len(ids), 1000)
    )
    assert all(len(row.ids) == 4 * row.length <= 4000 for row in sequences.values())
    assert sum(row.padding for row in sequences.values()) < 2000


def test_empty_input_returns_no_chunks(spark):
    tokenizer_path = queries.get_tokenizer_path(queries.PACKING_TOKENIZER)
    assert packing.pack_documents(documents(spark, []), tokenizer_path, 2, 64).isEmpty()


def test_sample_packs_with_under_one_percent_padding(spark):
    sf_dir = get_sample_folder("sf0.01")
    doc_ids, texts = zip(*read_document_texts(spark, sf_dir))
    ids_by_doc = dict(
        zip(doc_ids, encode_reference_ids(queries.PACKING_TOKENIZER, texts, 2))
    )
    sequence_lengths = defaultdict(int)
    for chunk in queries.packed_pieces(spark, sf_dir).orderBy("offset").collect():
        expected_ids = np.array(
            ids_by_doc[chunk.doc_id][chunk.start :][: chunk.length], "<u4"
        )
        assert (chunk.ids_crc32, chunk.offset) == (
            zlib.crc32(expected_ids),
            sequence_lengths[chunk.sequence_id],
        )
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) <= 4096
    assert (
        sum(map(len, ids_by_doc.values()))
        == sum(sequence_lengths.values())
        > 0.99 * 4096 * len(sequence_lengths)
    )
