"""PII detection with regex patterns and a skip-chain conditional random field (CRF).

Pattern matches are always kept. The CRF labels every token that is not a plain lower-case word,
using its shape, the preceding words and any overlapping pattern match. Chain edges link adjacent
tokens. *Skip edges* link each token to the first one with the same normalised form, at any
distance, and penalise different labels. A name introduced once by "Dear", or the last digits of a
phone number, can therefore be detected in other mentions that have no supporting context.

A lower-case word is also labelled if it follows a cue or has the same normalised form as a labelled
token. Words that are common in the corpus require an assignment cue, as in "password: will", so
"Dear Will" does not affect the verb "will".
"""

import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import accumulate, chain, compress, cycle, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    lit,
    substring,
    xxhash64,
)

from tillbook.llm.arrays import iter_strings, split_into_batches, lengths_to_offsets
from tillbook.llm.pii_examples import CUES, LOWER_CASE_CUES, Example, plant_values
from tillbook.llm.pii_patterns import PATTERN_KINDS, Span, find_pattern_spans
from tillbook.llm.rows import bounded_sample
from tillbook.llm.skip_chain import Graph, RandomField, fit_field

KINDS = (*PATTERN_KINDS, "name", "secret")
# Minimum marginal probability for the CRF to add a span.
CONFIDENCE_THRESHOLD = 0.8
# A word must appear in MIN_EXAMPLES examples to be learned: as a non-PII word if it is never PII,
# or as a cue if at least CUE_SHARE of the tokens after it are. Predefined cues are exempt.
MIN_EXAMPLES = 8
CUE_SHARE = 0.9
_LABELS = ("", *KINDS)
_BATCH_BYTES = 2**19
_TOKEN = re.compile(r"(\w+(?:[-._+]\w+)*+)")
_CUE_WORDS = frozenset(_TOKEN.findall(" ".join(chain(*CUES.values())).lower()))
_STRIP_PUNCTUATION = str.maketrans("", "", "-._+")
# Separators allowed between two tokens of the same PII value.
_JOINERS = (" ", "'")
# Feature order per token: prior features, identity (word or pattern), then context features.
_FEATURES, _IDENTITY = 5, 2
_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "added": pa.bool_(),
        }
    )
)


class _Tokens:
    """The candidate PII tokens of a text, with their features and edges."""

    def __init__(self, text: str, common_words: frozenset[str] = frozenset()):
        self.matches = find_pattern_spans(text)
        # Alternating separators and tokens, padded with two empty tokens as initial left context.
        parts = ["", "", "", "", *_TOKEN.split(text)]
        positions = _find_candidate_positions(parts, common_words)
        offsets = list(accumulate(map(len, parts)))
        self.starts = [offsets[pos - 1] for pos in positions]
        self.ends = [offsets[pos] for pos in positions]
        self.chain_edges = [
            (node, node + 1)
            for node, (pos, next_pos) in enumerate(pairwise(positions))
            if next_pos == pos + 2
            and parts[pos + 1] in _JOINERS
            and _is_lower(parts[pos]) == _is_lower(parts[next_pos])
        ]
        self.cores = [_normalise_token(parts[pos]) for pos in positions]
        self.skip_edges = list(_build_skip_edges(self.cores))
        self.features = [
            _extract_features(*parts[pos - 4 : pos + 1], pattern_kind)
            for pos, pattern_kind in zip(positions, self.kinds_under(self.matches))
        ]

    def kinds_under(self, spans: Iterable[Span]) -> list[str]:
        """Return the kind of a span overlapping each token, or an empty string if there is none."""
        kinds = [""] * len(self.starts)
        for kind, start, end in spans:
            first = bisect_right(self.ends, start)
            stop = bisect_left(self.starts, end)
            kinds[first:stop] = [kind] * (stop - first)
        return kinds

    def cued_words(self) -> set[str]:
        """Return the normalised tokens that follow a predefined cue, and those chained to them."""
        is_cued = [
            any(feature[:-1] in _get_cue_contexts() for feature in row[_IDENTITY + 1 :])
            for row in self.features
        ]
        for node, next_node in self.chain_edges:
            is_cued[next_node] |= is_cued[node]
        return set(compress(self.cores, is_cued))

    def added_spans(self, labels: np.ndarray) -> list[Span]:
        """Merge chained tokens with the same PII label into spans, excluding pattern matches."""
        if not labels.any():
            return []
        pattern_kinds = self.kinds_under(self.matches)
        chain_edges = set(self.chain_edges)
        spans, prev_node = [], None
        for node in np.flatnonzero(labels).tolist():
            if not pattern_kinds[node]:
                same_span = (prev_node, node) in chain_edges and labels[
                    prev_node
                ] == labels[node]
                start = spans.pop().start if same_span else self.starts[node]
                spans.append(Span(_LABELS[labels[node]], start, self.ends[node]))
                prev_node = node
        return spans


@dataclass(frozen=True)
class PiiModel:
    """A trained CRF with its feature vocabulary and the corpus's common words."""

    vocabulary: dict[tuple, int]
    field: RandomField
    common: frozenset[str]

    def spans(self, text: Column | str) -> Column:
        """Return all PII spans in the full text, sorted by ``start``, then in :data:`KINDS` order.

        Each span has a ``kind``, a ``start`` and exclusive ``end`` in code points, and an ``added``
        flag for CRF predictions. Pattern matches of different kinds may overlap; CRF spans never
        overlap another span. Null and empty texts have no spans. The result depends only on the
        text, so rows keep their other columns and duplicate texts get the same spans.
        """

        @arrow_udf(
            "array<struct<kind: string, start: bigint, end: bigint, added: boolean>>"
        )
        def personal_spans(texts: pa.Array) -> pa.Array:
            return pa.array(self.find(texts), _SPANS_TYPE, size=len(texts))

        return personal_spans(text)

    def redacted(self, text: Column | str) -> Column:
        """Replace each PII span with a placeholder such as ``<EMAIL>``, preserving nulls."""

        @arrow_udf("string")
        def redact(texts: pa.Array) -> pa.Array:
            results = map(_redact, iter_strings(texts), self.find(texts))
            return pa.array(
                list(results), pa.string(), mask=np.asarray(texts.is_null())
            )

        return redact(text)

    def find(self, texts: pa.Array) -> Iterator[list[tuple[str, int, int, bool]]]:
        """Yield the :meth:`spans` of each text in a batch."""
        sizes = pc.binary_length(texts).fill_null(0).to_numpy()
        for batch in split_into_batches(sizes, _BATCH_BYTES):
            documents = [
                _Tokens(text, self.common) for text in iter_strings(texts[batch])
            ]
            marginals = self.field.marginals(_build_graph(documents, self.vocabulary))
            labels = marginals.argmax(axis=0) * (
                marginals.max(axis=0) >= CONFIDENCE_THRESHOLD
            )
            offsets = lengths_to_offsets([len(tokens.starts) for tokens in documents])
            for tokens, doc_labels in zip(documents, np.split(labels, offsets[1:-1])):
                spans = [(*span, False) for span in tokens.matches]
                spans += [(*span, True) for span in tokens.added_spans(doc_labels)]
                yield sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def train_pii(
    docs: DataFrame,
    examples: int = 600,
    example_chars: int = 800,
    labelled: Sequence[Example] = (),
) -> PiiModel:
    """Train the CRF on synthetic PII injected into corpus text, plus any ``labelled`` examples.

    Samples at most ``examples`` distinct excerpts of up to ``example_chars`` characters. Excerpts
    are reused if the corpus is smaller; if it is empty, only the synthetic values are used.
    Excerpts may contain real PII, so their tokens that follow a cue are excluded from training.
    """
    excerpts = _sample_distinct_excerpts(docs, examples, example_chars) or [""]
    backgrounds = list(islice(cycle(excerpts), examples))
    synthetic = map(plant_values, backgrounds, range(examples))
    texts, spans = zip(*synthetic, *labelled)
    common_words = _find_common_words(excerpts)
    documents = [_Tokens(text, common_words) for text in texts]
    kinds = chain.from_iterable(map(_Tokens.kinds_under, documents, spans))
    labels = np.fromiter(map(_LABELS.index, kinds), np.int64)
    # Injection can put a negative example between a real cue and its value. Exclude both values.
    ambiguous = [
        _Tokens(background, common_words).cued_words() | tokens.cued_words()
        for background, tokens in zip(backgrounds, documents)
    ]
    ambiguous += [set()] * len(labelled)
    is_reliable = [
        word not in cued
        for tokens, cued in zip(documents, ambiguous)
        for word in tokens.cores
    ]
    train_mask = np.array(is_reliable, bool) | (labels > 0)
    vocabulary = _build_vocabulary(documents, labels, train_mask)
    graph = _build_graph(documents, vocabulary).among(train_mask)
    crf = fit_field(graph, labels, len(vocabulary) + 1, len(_LABELS))
    return PiiModel(vocabulary, crf, common_words)


def _sample_distinct_excerpts(docs: DataFrame, count: int, max_chars: int) -> list[str]:
    """Sample up to ``count`` distinct text prefixes, shuffling only hashes to select them."""
    excerpt = substring(coalesce("text", lit("")), 1, max_chars)
    excerpts = docs.select(excerpt.alias("text"), xxhash64(excerpt).alias("key"))
    sampled_keys = bounded_sample(excerpts.select("key").distinct(), "key", count)
    sample = excerpts.join(broadcast(sampled_keys), "key", "semi").distinct()
    return sorted(row.text for row in sample.collect())


def _find_common_words(excerpts: list[str]) -> frozenset[str]:
    """Return the lower-case or caseless words that appear without a cue in many excerpts."""
    uncued = (
        set(_TOKEN.findall(text)) - _Tokens(text).cued_words() for text in excerpts
    )
    counts = Counter(filter(str.isalpha, chain.from_iterable(uncued)))
    return frozenset(
        word
        for word, count in counts.items()
        if count >= MIN_EXAMPLES and word == word.lower()
    )


def _find_candidate_positions(
    parts: list[str], common_words: frozenset[str]
) -> list[int]:
    """Return the indices of the tokens to label in a list of alternating separators and tokens."""
    positions = range(5, len(parts), 2)
    words = parts[5::2]
    lower_words = list(map(str.lower, words))
    candidates = {
        pos
        for pos, word, lower in zip(positions, words, lower_words)
        if word != lower or not word.isalpha()
    }
    for cue_pos in compress(positions, map(_CUE_WORDS.__contains__, lower_words)):
        following = range(cue_pos + 2, min(cue_pos + 6, len(parts)), 2)
        candidates.update(
            i for i in following if _follows_cue(*parts[i - 4 : i + 1], common_words)
        )
    normalised = {_normalise_token(parts[pos]) for pos in candidates} - common_words
    return sorted(
        candidates.union(compress(positions, map(normalised.__contains__, words)))
    )


def _follows_cue(
    prev2: str, _: str, prev: str, sep: str, word: str, common_words: frozenset[str]
) -> bool:
    """Return whether the word could be the value of a preceding predefined cue."""
    if word in common_words and ":" not in sep and "=" not in sep:
        return False
    return not _get_cue_contexts(_is_lower(word)).isdisjoint(
        _get_left_contexts(prev2, prev, sep, word)
    )


def _is_lower(word: str) -> bool:
    return word.islower() and word.isalpha()


def _is_title(word: str) -> bool:
    """Return whether the word is cased like a name: title case, or in a caseless script."""
    return word.istitle() or (
        word.isalpha() and not word.islower() and word == word.lower()
    )


def _build_vocabulary(
    documents: list[_Tokens], labels: np.ndarray, train_mask: np.ndarray
) -> dict[tuple, int]:
    """Assign 1-based ids to the shape, non-PII word and cue features of the training tokens."""
    rows = [row for tokens in documents for row in tokens.features]
    doc_ids = [
        doc_id for doc_id, tokens in enumerate(documents) for _ in tokens.features
    ]
    counts = Counter(chain.from_iterable(compress(rows, train_mask)))
    pii_counts = Counter(chain.from_iterable(compress(rows, labels)))
    feature_docs = {
        (feature, i)
        for row, i in compress(zip(rows, doc_ids), train_mask)
        for feature in row
    }
    doc_freq = Counter(feature for feature, _ in feature_docs)

    def should_keep(feature: tuple) -> bool:
        if feature[0] == "word":
            return doc_freq[feature] >= MIN_EXAMPLES and not pii_counts[feature]
        if feature[0] == "after" and feature[:-1] not in _get_cue_contexts():
            # Most lower-case words are not nodes, so their biased PII rate would make "is" a cue.
            if feature[-1] == "lower":
                return False
            return (
                doc_freq[feature] >= MIN_EXAMPLES
                and pii_counts[feature] >= CUE_SHARE * counts[feature]
            )
        return True

    return {
        feature: index
        for index, feature in enumerate(filter(should_keep, counts), start=1)
    }


def _extract_features(
    prev2: str, _: str, prev: str, sep: str, word: str, pattern_kind: str
) -> tuple[tuple, ...]:
    """Extract CRF features from a token, the separator before it and the two preceding words."""
    if _is_lower(word):
        category, shape = "lower", "aa"
    elif word.isalpha():
        category = "letters"
        shape = "Aa" if _is_title(word) else "AA" if word.isupper() else "aA"
    else:
        classes = {
            "0" if char.isdigit() else "a" if char.isalpha() else char
            for char in set(word)
        }
        category = "mixed" if "a" in classes else "digits"
        shape = "".join(sorted(classes))
        category += " long" * (len(word) >= 7)
    unigram, bigram = _get_left_contexts(prev2, prev, sep, word)
    return (
        ("any",),
        ("shape", shape, category),
        ("pattern", pattern_kind) if pattern_kind else ("word", word.lower()),
        (*unigram, category),
        (*bigram, category),
    )


def _get_left_contexts(
    prev2: str, prev: str, sep: str, word: str
) -> tuple[tuple, tuple]:
    """Return the unigram (with its separator) and the bigram that precede a token."""
    sep = sep.replace(" ", "")[-2:]
    # Any capitalised word may be a first name, so a cue before it also applies to the next word.
    prev_form = f"Aa{sep}" if _is_title(prev) and prev != word else prev.lower()
    return ("after", prev.lower(), sep), ("after", (prev2.lower(), prev_form))


@cache
def _get_cue_contexts(lower_case: bool = False) -> frozenset[tuple]:
    """Return the left contexts of the predefined cues, e.g. "signed by" but not "by" alone."""
    contexts = set()
    for kind, phrases in CUES.items():
        for phrase in (
            set(phrases).intersection(LOWER_CASE_CUES) if lower_case else phrases
        ):
            *_, prev2, _, prev, sep = "", *_TOKEN.split(phrase.partition("{}")[0])
            unigram, bigram = _get_left_contexts(prev2, prev, sep, "")
            contexts.add(bigram if prev2 else unigram)
            if kind == "name" and not prev2 and not lower_case:
                contexts.add(_get_left_contexts(prev, "Given", " ", "Family")[1])
    return frozenset(contexts)


def _normalise_token(word: str) -> str:
    """Lower-case a token and strip its punctuation."""
    return (
        word.lower() if word.isalpha() else word.lower().translate(_STRIP_PUNCTUATION)
    )


def _build_skip_edges(normalised_words: Iterable[str]) -> Iterator[tuple[int, int]]:
    """Yield an edge between each repeated word and its first occurrence, ignoring short words."""
    first_seen: dict[str, int] = {}
    for node, word in enumerate(normalised_words):
        if (
            len(word) >= (7 if word.isdigit() else 3)
            and first_seen.setdefault(word, node) < node
        ):
            yield first_seen[word], node


def _build_graph(documents: list[_Tokens], vocabulary: dict[tuple, int]) -> Graph:
    """Build a single graph for a batch of documents, with no edges between documents.

    Prior features are divided among tokens linked by skip edges. The prior favours non-PII, and
    would otherwise outweigh any cue for a frequently mentioned name. Chain edges are dropped at
    tokens whose identity is in the vocabulary, so "The" does not affect the name after it. They are
    also deduplicated per word pair, so that evidence is not counted repeatedly.
    """
    features = chain.from_iterable(
        row for tokens in documents for row in tokens.features
    )
    feature_ids = np.fromiter(
        map(vocabulary.get, features, repeat(0)), np.int64
    ).reshape(-1, _FEATURES)
    doc_offsets = lengths_to_offsets([len(tokens.starts) for tokens in documents])[:-1]

    def concat_edges(edges: list[list[tuple[int, int]]]) -> np.ndarray:
        endpoints = (
            np.array(list(chain.from_iterable(edges)), np.int64).reshape(-1, 2).T
        )
        return endpoints + np.repeat(doc_offsets, list(map(len, edges)))

    skip_edges = concat_edges([tokens.skip_edges for tokens in documents])
    first_mentions = np.arange(len(feature_ids))
    first_mentions[skip_edges[1]] = skip_edges[0]
    values = np.ones(feature_ids.shape)
    values[:, :_IDENTITY] /= np.bincount(first_mentions)[first_mentions, None]
    chain_edges = concat_edges([tokens.chain_edges for tokens in documents])
    chain_edges = chain_edges[:, ~feature_ids[chain_edges, _IDENTITY].any(axis=0)]
    _, unique_idx = np.unique(
        np.array([len(feature_ids), 1]) @ first_mentions[chain_edges], return_index=True
    )
    return Graph(feature_ids, values, [chain_edges[:, unique_idx], skip_edges])


def _redact(text: str, spans: list[tuple[str, int, int, bool]]) -> str:
    pieces, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            pieces += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*pieces, text[cursor:]])
