"""Deduplicate passages using a sliding window of sentences (Raffel et al., 2020).

Each span of consecutive sentences is hashed, and a global aggregation finds the first occurrence
of each hash. The first occurrences are joined back to their documents, and sentences covered by
any other span are removed. Partial aggregation avoids skew: even a passage shared by a third of
the corpus is reduced to one row per task before the shuffle, and its hash is never a join key.
"""

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, collect_list, isnotnull, struct, when

from tillbook.llm.arrays import iter_strings, concat_ranges
from tillbook.llm.rows import ROW_KEY, row_key

# Matches a newline, a CJK sentence terminator, or an ASCII terminator followed by whitespace,
# along with any trailing whitespace.
_SENTENCE_END = re.compile(r"[.!?\n。！？](?:(?<![.!?])|(?=\s))\s*")
_CLEANED_TYPE = pa.struct(
    {"text": pa.string(), "n_sentences": pa.int64(), "n_removed": pa.int64()}
)


@dataclass(frozen=True)
class SpanRule:
    """Length thresholds for grouping consecutive sentences into spans.

    A span normally contains ``sentences`` sentences. Short passages such as "Yes. No. Thanks."
    repeat by chance, so a span is extended until it has ``min_words`` words. Long passages rarely
    do, so fewer sentences also form a span once they reach ``enough_words`` words.
    """

    sentences: int = 3
    min_words: int = 15
    enough_words: int = 25

    def ends(self, sentences: list[str]) -> list[int]:
        """Return the exclusive end of the shortest span starting at each sentence, if one fits."""
        return self._ends(_word_offsets(sentences))

    def spans(self, sentences: list[str]) -> list[tuple[int, int]]:
        """Return all spans as sorted, half-open ``(start, end)`` ranges of sentence indices.

        Each sentence starts its shortest span and its full-length span, if they fit. An extra span
        extends backward from the last sentence so that short trailing sentences are covered.
        """
        offsets = _word_offsets(sentences)
        count = len(sentences)
        spans = []
        for start, end in enumerate(self._ends(offsets)):
            spans.append((start, end))
            if end < start + self.sentences <= count:
                spans.append((start, start + self.sentences))
        start = max(
            count - self.sentences,
            bisect_right(offsets, offsets[-1] - self.enough_words) - 1,
        )
        start = min(
            start, count - 1, bisect_right(offsets, offsets[-1] - self.min_words) - 1
        )
        return sorted({*spans, (start, count)}) if start >= 0 else spans

    def _ends(self, offsets: list[int]) -> list[int]:
        ends = []
        for start in range(len(offsets) - 1):
            end = min(
                start + self.sentences,
                bisect_left(offsets, offsets[start] + self.enough_words),
            )
            end = max(
                end, start + 1, bisect_left(offsets, offsets[start] + self.min_words)
            )
            if end >= len(offsets):
                break
            ends.append(end)
        return ends


def _word_offsets(sentences: list[str]) -> list[int]:
    return list(
        accumulate((len(sentence.split()) for sentence in sentences), initial=0)
    )


def split_sentences(text: str) -> list[str]:
    """Split text into sentences, keeping trailing whitespace so that the split is lossless."""
    boundaries = [
        0,
        *(match.end() for match in _SENTENCE_END.finditer(text)),
        len(text),
    ]
    return [text[start:end] for start, end in pairwise(boundaries) if start < end]


def remove_repeated_sentences(
    docs: DataFrame, rule: SpanRule = SpanRule()
) -> DataFrame:
    """Remove every sentence covered by a span that occurred earlier in the corpus.

    Occurrences are ordered by document id (nulls last), then by position within the document.
    Matching ignores case and normalises whitespace. Returns one row per input row with ``doc_id``,
    the deduplicated ``text``, ``n_sentences`` (the original count) and ``n_removed``.

    Null texts and texts shorter than one span are unchanged. Rows with the same id and text are
    treated as one document and get the same result. Other columns are ignored.
    """
    keyed_df = docs.select(*row_key(), "doc_id", "text")
    schema = "row_id bigint, row_tag bigint, span int, high bigint, low bigint"
    originals_df = (
        keyed_df.drop("doc_id")
        .mapInArrow(lambda batches: _hash_spans(batches, rule), schema)
        .groupBy("high", "low")
        .agg(F.min(struct(*ROW_KEY, "span")).alias("first"))
        .select("first.*")
        .groupBy(*ROW_KEY)
        .agg(collect_list("span").alias("originals"))
    )

    @arrow_udf("text string, n_sentences bigint, n_removed bigint")
    def deduplicate(texts: pa.Array, span_ids: pa.Array) -> pa.Array:
        rows = map(
            _remove_duplicate_spans,
            iter_strings(texts),
            (ids.as_py() or [] for ids in span_ids),
            repeat(rule),
        )
        return pa.array(rows, _CLEANED_TYPE, size=len(texts))

    deduped_df = keyed_df.join(originals_df, ROW_KEY, "left").withColumn(
        "new", deduplicate("text", "originals")
    )
    text_col = when(isnotnull("text"), col("new.text")).alias("text")
    return deduped_df.select("doc_id", text_col, "new.n_sentences", "new.n_removed")


def _hash_spans(
    batches: Iterable[pa.RecordBatch], rule: SpanRule
) -> Iterator[pa.RecordBatch]:
    """Emit one row per span with its row key, index within the document and 128-bit hash."""

    def compute_digests(text: str) -> bytes:
        sentences = split_sentences(text)
        normalised = [
            " ".join(sentence.lower().split()).encode() for sentence in sentences
        ]
        spans = (
            b"\n".join(normalised[start:end]) for start, end in rule.spans(sentences)
        )
        return b"".join(map(xxhash.xxh3_128_digest, spans))

    for batch in batches:
        doc_digests = list(map(compute_digests, iter_strings(batch["text"])))
        counts = np.fromiter(map(len, doc_digests), np.int64) // 16
        keys = (
            batch.select(ROW_KEY)
            .take(np.repeat(np.arange(len(counts)), counts))
            .columns
        )
        span_ids = concat_ranges(np.zeros_like(counts), counts).astype(np.int32)
        hashes = np.frombuffer(b"".join(doc_digests), np.int64).reshape(-1, 2).T
        yield pa.record_batch(
            [*keys, span_ids, *hashes], [*ROW_KEY, "span", "high", "low"]
        )


def _remove_duplicate_spans(
    text: str, originals: list[int], rule: SpanRule
) -> tuple[str, int, int]:
    sentences = split_sentences(text)
    spans = rule.spans(sentences)
    duplicate_span_ids = set(range(len(spans))).difference(originals)
    removed_indices = {
        i for span_id in duplicate_span_ids for i in range(*spans[span_id])
    }
    retained = (
        sentence for i, sentence in enumerate(sentences) if i not in removed_indices
    )
    return "".join(retained), len(sentences), len(removed_indices)
