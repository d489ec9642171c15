"""Test per-word tokenization, grammar compression and the token shard round trip."""

import functools
import random
import zlib
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from tests.llm.support import (
    documents,
    generate_text,
    read_document_texts,
    encode_reference_ids,
)
from tests.support import get_sample_folder, collect_tuples
from tillbook.llm import queries, token_shards
from tillbook.llm.grammar import compress
from tillbook.llm.tokenizing import Encoder

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x1c\x85\u00a0\u2003\u3000\u0301.,'s1İΣßé好",
    "  ",
    " word",
    "<|endoftext|>",
]
TEXTS = st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map(
    "".join
)


@functools.cache
def encoder_and_library(name):
    tokenizer_json = Path(queries.get_tokenizer_path(name)).read_text()
    return Encoder(tokenizer_json, 7), Tokenizer.from_str(tokenizer_json)


def encode_texts(encoder, texts):
    batches = encoder.encode(
        pa.array(["skipped", *texts], pa.string())[1:], tokens_at_once=20
    )
    ids_per_batch = (np.split(ids, counts.cumsum()[:-1]) for _, ids, counts in batches)
    return [ids.tolist() for ids in chain(*ids_per_batch)]


@pytest.mark.parametrize("name", [queries.PACKING_TOKENIZER, queries.SHARD_TOKENIZER])
@settings(deadline=None, max_examples=300)
@given(st.lists(TEXTS | st.none(), min_size=1, max_size=5))
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    encoder, tokenizer = encoder_and_library(name)
    assert encoder._by_word
    assert encode_texts(encoder, texts) == [
        [*tokenizer.encode(text or "").ids, 7] for text in texts
    ]


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path(queries.SHARD_TOKENIZER))
    tokenizer.normalizer = normalizers.Prepend(">")
    assert encode_texts(Encoder(tokenizer.to_str(), 7), ["a b"]) == [
        [*tokenizer.encode("a b").ids, 7]
    ]


@settings(deadline=None)
@given(st.lists(st.integers(0, 3), min_size=1), st.integers(1, 40), st.data())
def test_grammar_decodes_any_range_to_original_ids(pattern, repeats, data):
    ids = np.array(pattern * repeats, "<u4") * 25_000
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    grammar = compress(ids)
    assert grammar.decode(0, len(ids)).tolist() == ids.tolist()
    assert grammar.decode(start, stop).tolist() == ids[start:stop].tolist()


@pytest.mark.parametrize("distinct", [1, 64])
def test_compression_builds_nested_rules(distinct):
    grammar = compress(np.arange(2**16, dtype="<u4") % distinct)
    assert len(grammar.sequence) + 2 * len(grammar.rules) < 200
    assert grammar.rule_lengths.max() >= 4096


def test_large_vocabulary_uses_32_bit_symbols():
    ids = np.concatenate([np.arange(70_000), np.arange(50_000) % 9]).astype("<u4")
    grammar = compress(ids)
    assert grammar.sequence.itemsize == 4 and len(grammar.sequence) < 80_000
    assert (grammar.decode(0, len(ids)) == ids).all()


def test_compression_continues_after_low_gain_passes():
    rng = np.random.default_rng(1)
    pairs = np.arange(40_000, dtype="<u4").reshape(-1, 2)
    ids = rng.permutation(np.repeat(pairs, 8, axis=0)).ravel()
    grammar = compress(ids)
    assert len(grammar.rules) == len(pairs) and len(grammar.sequence) == len(ids) // 2
    assert (grammar.decode(0, len(ids)) == ids).all()


@pytest.mark.parametrize(("noise", "width"), [(0, 4), (1_000_000, 2)])
def test_symbols_widen_only_when_shard_size_decreases(noise, width):
    rng = np.random.default_rng(1)
    passages = np.tile(rng.permutation(45_000), 20)
    ids = np.concatenate([passages, rng.integers(0, 45_000, noise)]).astype("<u4")
    (shard,) = token_shards._build_shard_row(
        pa.array([1]), ids, np.array([len(ids)])
    ).to_pylist()
    grammar = token_shards._decode_grammar(shard)
    assert grammar.sequence.itemsize == width
    assert (grammar.decode(0, len(ids)) == ids).all()


def test_shards_round_trip_documents_and_token_ranges(spark, tmp_path):
    rng = random.Random(1)
    rows = [
        (None, "no id"),
        (-3, None),
        (0, ""),
        *((n, generate_text(rng, n)) for n in range(1, 150)),
    ]
    rows += [(150, generate_text(rng, 20_000)), (2**40, "twice"), (2**40, "twice")]
    expected_ids = encode_reference_ids(
        queries.SHARD_TOKENIZER, (text for _, text in rows), 0
    )
    docs = documents(spark, rng.sample(rows, len(rows)))
    shard_dir = str(tmp_path / "tokens")
    tokenizer_path = queries.get_tokenizer_path(queries.SHARD_TOKENIZER)
    token_shards.write_token_shards(
        docs, shard_dir, tokenizer_path, 0, shard_tokens=5000
    )
    assert collect_tuples(
        token_shards.read_documents(spark, shard_dir).orderBy("start")
    ) == [
        (doc_id, start, len(ids), np.array(ids, "<u4").tobytes())
        for (doc_id, _), ids, start in zip(
            rows, expected_ids, accumulate(map(len, expected_ids), initial=0)
        )
    ]
    segments = sorted(
        collect_tuples(token_shards.read_token_range(spark, shard_dir, 777, 12_345))
    )
    assert len(segments) > 1 and segments[0][0] == 777
    actual_ids = np.frombuffer(b"".join(ids for _, ids in segments), "<u4")
    assert actual_ids.tolist() == list(chain(*expected_ids))[777:12_345]
    assert token_shards.read_token_range(spark, shard_dir, 10**9, 10**10).isEmpty()
    token_shards.write_token_shards(
        docs.limit(0), f"{shard_dir}-empty", tokenizer_path, 0
    )
    assert token_shards.read_documents(spark, f"{shard_dir}-empty").isEmpty()


def test_sample_round_trips_with_under_two_bytes_per_token(cluster_like, tmp_path):
    sf_dir = get_sample_folder("sf0.01")
    rows = read_document_texts(cluster_like, sf_dir)
    expected_ids = encode_reference_ids(
        queries.SHARD_TOKENIZER, (row[1] for row in rows), 0
    )
    assert sorted(
        collect_tuples(
            queries.token_shard_round_trip(cluster_like, sf_dir, str(tmp_path))
        )
    ) == [
        (row[0], start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for row, ids, start in zip(
            rows, expected_ids, accumulate(map(len, expected_ids), initial=0)
        )
    ]
    stored_bytes = sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
    assert stored_bytes < 1.6 * sum(map(len, expected_ids))
