"""Test sentence span deduplication against hand-written cases and a single-pass reference."""

import random
from collections import Counter

from tests.llm.support import documents, generate_text, read_document_texts
from tests.support import get_sample_folder, collect_tuples
from tillbook.llm import queries
from tillbook.llm.sentence_spans import (
    SpanRule,
    remove_repeated_sentences,
    split_sentences,
)


def find_first_qualifying_span(sentence_words, candidate_spans):
    """Return a list with the first span that meets the default minimum word count, if any."""
    for start, end in candidate_spans:
        if sum(map(len, sentence_words[start:end])) >= (15 if end - start >= 3 else 25):
            return [(start, end)]
    return []


def reference_sentence_dedup(rows):
    """Deduplicate with the default rule, tracking all seen spans in one in-memory set."""
    seen = set()
    for doc_id, text in sorted(rows):
        sentences, removed_indices = split_sentences(text), set()
        sentence_words = [tuple(sentence.lower().split()) for sentence in sentences]
        num_sentences, spans = len(sentence_words), set()
        for start in range(num_sentences):
            for min_sentences in (1, 3):
                ends = range(start + min_sentences, num_sentences + 1)
                spans.update(
                    find_first_qualifying_span(
                        sentence_words, ((start, end) for end in ends)
                    )
                )
        spans.update(
            find_first_qualifying_span(
                sentence_words,
                ((start, num_sentences) for start in reversed(range(num_sentences))),
            )
        )
        for start, end in sorted(spans):
            span_key = tuple(sentence_words[start:end])
            removed_indices.update(range(start, end) if span_key in seen else ())
            seen.add(span_key)
        remaining_text = "".join(
            sentence for n, sentence in enumerate(sentences) if n not in removed_indices
        )
        yield doc_id, remaining_text, len(sentences), len(removed_indices)


def test_sentence_splitting_is_lossless():
    sentences = ["It is 3.5 km?! ", "Yes\n\n", "好。", "See a.b now.  ", "End."]
    assert split_sentences("".join(sentences)) == sentences


def test_span_size_adapts_to_sentence_length():
    sentences = ["w " * num_words for num_words in (30, 6, 6, 6, 1, 1, 1, 9)]
    assert SpanRule().ends(sentences) == [1, 4, 7, 8]


def test_keeps_only_first_occurrence_of_each_span(cluster_like):
    long_text = generate_text(random.Random(1), 40_000)
    cases = [
        (2, "X. A. B. C. Y.", "X. Y.", 5, 3),
        (1, "A.  b.\nC. D.", "A.  b.\nC. D.", 4, 0),
        (1, "A.  b.\nC. D.", "A.  b.\nC. D.", 4, 0),
        (3, "A. B. Z. B. C.", "A. B. Z. B. C.", 5, 0),
        (4, "P. Q. R. S. P. Q. R.", "P. Q. R. S. ", 7, 3),
        (None, "A. B. C. D.", "", 4, 4),
        (5, None, None, 0, 0),
        (6, "", "", 0, 0),
        (7, long_text, long_text, 5000, 0),
        (8, f"New. {long_text}", "New. ", 5001, 5000),
        *((n, f"Own {n}. P. Q. R.", f"Own {n}. ", 4, 3) for n in range(10, 400)),
    ]
    docs = documents(cluster_like, [case[:2] for case in cases])
    deduplicated_df = remove_repeated_sentences(docs, SpanRule(min_words=1))
    assert Counter(collect_tuples(deduplicated_df)) == Counter(
        (case[0], *case[2:]) for case in cases
    )
    assert remove_repeated_sentences(docs.limit(0)).isEmpty()


def test_removes_short_trailing_sentences_of_duplicate_passage(spark):
    def make_passage(word, *lengths):
        return "".join(
            f"{f'{word} ' * (length - 1)}{n}. " for n, length in enumerate(lengths)
        )

    embedded = make_passage("a", 13, 36, 10)
    short_tail = make_passage("b", 36, 2, 2, 2)
    pair = make_passage("c", 30, 4)
    originals = [(1, f"Before. {embedded}After."), (2, short_tail), (3, pair)]
    duplicates = [(4, f"Own start. {embedded}Own end."), (5, short_tail), (6, pair)]
    deduplicated_df = remove_repeated_sentences(
        documents(spark, originals + duplicates)
    )
    expected = [*originals, (4, "Own start. Own end."), (5, ""), (6, "")]
    assert sorted(collect_tuples(deduplicated_df.select("doc_id", "text"))) == expected


def test_sample_matches_single_pass_reference(spark):
    sf_dir = get_sample_folder("sf0.01")
    rows = read_document_texts(spark, sf_dir)
    expected = list(reference_sentence_dedup(rows))
    assert any(row[3] for row in expected)
    assert (
        sorted(collect_tuples(queries.repeated_sentence_removal(spark, sf_dir)))
        == expected
    )
