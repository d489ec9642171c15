"""Test PII patterns, belief propagation and skip-chain CRF detection. All PII here is synthetic."""

import hashlib
import random
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import documents, generate_text, read_document_texts
from tests.support import get_sample_folder, collect_tuples
from tillbook.llm import pii, queries
from tillbook.llm.pii_patterns import find_pattern_spans
from tillbook.llm.skip_chain import Graph, RandomField

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"+@. -()_é07",
    "a@b.c",
    "1.2.",
    "256",
    "0255",
    "0000",
    "4111111111111111",
    "+1 (702)",
]


def find_reference_spans(text):
    """Yield PII spans using conventional regexes with range, length and Luhn validation."""
    for kind, pattern in REFERENCE_PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(char) for char in reversed(match[0]) if char.isdigit()]
            checksum = sum(digits[::2]) + sum(
                sum(divmod(2 * digit, 10)) for digit in digits[1::2]
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 12 <= len(digits) <= 19 and checksum % 10 == 0)
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                yield kind, *match.span()


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [(n, generate_text(rng, 100)) for n in range(300)]
    return pii.train_pii(documents(spark, [*rows, (None, None), (0, "")]))


def redacted(model, text):
    return pii._redact(text, *model.find(pa.array([text])))


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=4).map("".join))
def test_pattern_spans_match_reference_regexes(text):
    assert find_pattern_spans(text) == list(find_reference_spans(text))


def test_long_near_matches_are_scanned_in_linear_time():
    assert (
        find_pattern_spans(f"{'a' * 10**6}@ {'7' * 10**6}.1.1.1 +1{' ' * 10**6}") == []
    )


def test_belief_propagation_is_exact_on_trees_and_approximate_on_loopy_graphs():
    rng = np.random.default_rng(1)
    crf = RandomField(rng.normal(size=(4, 3)), np.array([0.5, 0.8]))
    for skip_edges, tolerance in [([[0], [3]], 1e-9), ([[0, 0], [3, 2]], 0.02)]:
        edges = [np.array([[0, 1], [1, 2]]), np.array(skip_edges)]
        expected = np.zeros((3, 4))
        for labels in map(np.array, product(range(3), repeat=4)):
            cost = crf.costs @ [
                np.not_equal(*labels[endpoints]).sum() for endpoints in edges
            ]
            expected[labels, range(4)] += np.exp(
                crf.weights[range(4), labels].sum() - cost
            )
        actual = crf.marginals(Graph(np.arange(4)[:, None], np.ones((4, 1)), edges))
        assert actual == pytest.approx(expected / expected.sum(axis=0), abs=tolerance)


@pytest.mark.parametrize(
    ("giveaway", "mention", "kind"),
    [
        ("Dear Ilsa Quendrow,", "Quendrow", "NAME"),
        ("ask Mr. Quendrow", "QUENDROW", "NAME"),
        ("Dear Quendrow,", "quendrow", "NAME"),
        ("my name is quendrow", "quendrow", "NAME"),
        ("Dear 王小明,", "王小明", "NAME"),
        ("Name: سلمى قندرو,", "قندرو", "NAME"),
        ("password: swordfish", "swordfish", "SECRET"),
        ("password: 芝麻开门", "芝麻开门", "SECRET"),
        ("ring +1 (702) 555-0142", "555.0142", "PHONE"),
        ("mail ilsa.quendrow@post.example", "ilsa_quendrow", "EMAIL"),
        ("password: x7kq92mm41zz", "x7kq92mm41zz", "SECRET"),
    ],
)
@pytest.mark.parametrize("times", [1, 30])
def test_detected_pii_label_propagates_to_distant_mentions(
    model, giveaway, mention, kind, times
):
    body = (
        f" then {generate_text(random.Random(2), 2000)}"
        + f" and so {mention} went on" * times
    )
    assert redacted(model, body) == body
    actual = redacted(model, giveaway + body)
    assert (
        actual.endswith(body.replace(mention, f"<{kind}>"))
        and actual.count(kind) == times + 1
    )


def test_lowercase_prose_near_cue_or_name_is_not_redacted(model):
    prose = (
        "call me about the card game, die Frau geht, signed by everyone ten ms later"
    )
    prose += ", and it is raining"
    assert redacted(model, prose) == prose
    assert (
        redacted(model, "Mr. Quendrow went home. Went he?")
        == "Mr. <NAME> went home. Went he?"
    )
    word = min(model.common)
    assert redacted(model, f"Dear {word.title()}, we {word} go").endswith(
        f", we {word} go"
    )


def test_redaction_and_spans_handle_edge_case_rows(spark, model):
    long_text = generate_text(random.Random(3), 100_000)
    pii_text = "\U0001f6d2 +4222222222222 a@b.example"
    docs = documents(
        spark,
        [
            (1, None),
            (None, ""),
            (2, pii_text),
            (2, pii_text),
            (3, f"{long_text} 10.0.0.1"),
        ],
    )
    redacted_text = "\U0001f6d2 <PHONE> <EMAIL>"
    texts = [text for (text,) in collect_tuples(docs.select(model.redacted("text")))]
    assert texts == [None, "", redacted_text, redacted_text, f"{long_text} <IP>"]
    spans = [
        [span[:3] for span in doc_spans]
        for (doc_spans,) in docs.select(model.spans("text")).collect()
    ]
    assert spans[:3] == [[], [], [("phone", 2, 16), ("card", 3, 16), ("email", 17, 28)]]


def test_training_on_empty_corpus_returns_usable_model(spark):
    docs = documents(spark, [])
    model = pii.train_pii(docs, examples=20)
    assert docs.select(model.spans("text")).isEmpty()
    assert redacted(model, "to a@b.example") == "to <EMAIL>"


def test_sample_spans_include_all_pattern_matches_and_skip_plain_prose(spark):
    sf_dir = get_sample_folder("sf0.01")
    texts = dict(read_document_texts(spark, sf_dir))
    for doc_id, *counts, digest, spans in collect_tuples(
        queries.personal_data_spans(spark, sf_dir)
    ):
        text = texts.pop(doc_id)
        reference_spans = sorted(find_reference_spans(text), key=lambda span: span[1])
        formatted_spans = [":".join(map(str, span)) for span in reference_spans]
        assert counts == [
            sum(span[0] == kind for span in reference_spans)
            for kind in REFERENCE_PATTERNS
        ]
        assert digest == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        assert set(formatted_spans) <= set(spans.split(","))
        assert not spans or re.search("[0-9]", text)
    assert not texts


def test_detects_secrets_in_sample(spark):
    sf_dir = get_sample_folder("sf0.01")
    spans_by_doc = dict(
        collect_tuples(
            queries.personal_data_spans(spark, sf_dir).select("doc_id", "spans")
        )
    )
    secrets = [
        (doc_id, f"secret:{match.start(1)}:{match.end(1)}")
        for doc_id, text in read_document_texts(spark, sf_dir)
        for match in re.finditer(r'token = "(\w+)"', text)
    ]
    assert secrets
    assert [
        (doc_id, span)
        for doc_id, span in secrets
        if span not in spans_by_doc[doc_id].split(",")
    ] == []


def test_context_cues_apply_regardless_of_corpus_frequency(spark):
    rng = random.Random(4)
    # The secrets and names are synthetic test data.
    template = 'token = "{:040x}" signed by Ilsa Quendrow, ask Mr. Ode Varn'
    rows = [
        (n, f"{template.format(rng.getrandbits(160))}. {generate_text(rng, 60)}")
        for n in range(300)
    ]
    model = pii.train_pii(documents(spark, rows))
    actual = redacted(model, template.format(rng.getrandbits(160)))
    assert actual == 'token = "<SECRET>" signed by <NAME>, ask Mr. <NAME>'


def test_excerpt_sample_is_full_and_distinct_despite_duplicates(spark):
    rows = [(n, f"own {n}" if n < 30 else f"one start {n}") for n in range(3000)]
    excerpts = pii._sample_distinct_excerpts(documents(spark, rows), 20, 9)
    assert len(excerpts) == len(set(excerpts)) == 20
