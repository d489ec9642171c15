"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library.

A BPE tokenizer never merges across word boundaries, and most words repeat. Texts are therefore
split into words, each distinct word is encoded once, and the ids are reassembled. The result is
identical to encoding the whole text, at a fifth of the cost.
"""

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tillbook.llm.arrays import split_into_batches, lengths_to_offsets, concat_ranges

_WORDS_PER_CALL = 128
# The last two UTF-8 bytes of each non-ASCII whitespace character.
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(char.encode()[-2:])
    for char in map(chr, range(0x80, 0x3001))
    if char.isspace()
]
# Fall back to whole-text encoding if word-by-word encoding gives different ids for this text.
_PROBE_TEXT = "It's  a test,\n\n of Café au lait. 12,5 %\t \nİ x.y end. "


class MemoryLimits(NamedTuple):
    """Per-worker size limits for a batch of text and for the word cache.

    Higher limits reduce re-encoding. Memory usage is about ten times the configured sizes.
    """

    batch_bytes: int = 5 * 2**20
    remembered_bytes: int = 10 * 2**20


class _EncodedWords(NamedTuple):
    """Words, their concatenated token ids, and the token count of each word."""

    texts: pa.Array
    ids: np.ndarray
    lengths: np.ndarray


class Encoder:
    """Encodes Arrow text columns, appending ``eos_id`` to each text."""

    def __init__(
        self, definition: str, eos_id: int, memory: MemoryLimits = MemoryLimits()
    ):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id, self._memory = eos_id, memory
        # Word boundaries are marked by a suffix on the last token or a leading space on the first.
        self._suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab()
        self._is_marked = np.zeros(max(vocabulary.values()) + 1, bool)
        self._is_marked[list(vocabulary.values())] = [
            token.endswith(self._suffix) if self._suffix else token.startswith("Ġ")
            for token in vocabulary
        ]
        self._known = _EncodedWords(
            pa.array([], pa.large_string()), *self._encode_apart([])
        )
        self._by_word = True
        ((_, ids, _),) = self.encode(pa.array([_PROBE_TEXT]), 2**20)
        self._by_word = ids[:-1].tolist() == self._ids(_PROBE_TEXT)

    def encode(
        self, texts: pa.Array, tokens_at_once: int
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield (row slice, ids, per-row counts) in batches of about ``tokens_at_once`` tokens."""
        words, row_offsets = self._split(texts.cast(pa.large_string()).fill_null(""))
        flat_ids, starts, lengths = self._encode_words(words.dictionary)
        # Treat the EOS token as an extra word appended to each text.
        starts = np.append(starts, len(flat_ids))
        lengths = np.append(lengths, np.int32(1))
        flat_ids = np.append(flat_ids, np.uint32(self._end_id))
        words = np.insert(words.indices.to_numpy(), row_offsets[1:], len(starts) - 1)
        row_offsets = row_offsets + np.arange(len(row_offsets))
        word_lengths = lengths.take(words)
        counts = np.add.reduceat(word_lengths, row_offsets[:-1], dtype=np.int64)
        for rows in split_into_batches(counts, tokens_at_once):
            word_slice = slice(row_offsets[rows.start], row_offsets[rows.stop])
            yield rows, flat_ids.take(
                concat_ranges(starts.take(words[word_slice]), word_lengths[word_slice])
            ), counts[rows]

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _split(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return dictionary-encoded words (with leading whitespace) and each text's word offset."""
        _, offsets, buffer = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        data = np.frombuffer(buffer, np.uint8)[offsets[0] : offsets[-1]]
        splits = (
            _find_word_starts(data) if self._by_word else np.zeros(len(data) + 1, bool)
        )
        splits[offsets - offsets[0]] = True
        splits = np.flatnonzero(splits) + offsets[0]
        words = pa.LargeStringArray.from_buffers(
            len(splits) - 1, pa.py_buffer(splits), buffer
        )
        return words.dictionary_encode(), np.searchsorted(splits, offsets)

    def _encode_words(
        self, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a flat array of token ids, and each distinct word's offset and length in it."""
        if not self._by_word:
            ids, lengths = self._encode_apart(words.to_pylist())
            return ids, lengths_to_offsets(lengths)[:-1], lengths
        cache = self._known
        matches = pc.index_in(cache.texts, words).fill_null(-1).to_numpy()
        indices = np.full(len(words), -1)
        indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = np.flatnonzero(indices < 0)
        is_alpha = np.asarray(pc.match_substring_regex(words.take(misses), r"^ \pL+$"))
        misses = np.concatenate([misses[is_alpha], misses[~is_alpha]])
        indices[misses] = len(cache.texts) + np.arange(len(misses))
        new_words = words.take(misses)
        alpha_words, other_words = np.split(np.asarray(new_words), [is_alpha.sum()])
        encoded = map(
            self._encode_together, batched(alpha_words.tolist(), _WORDS_PER_CALL)
        )
        parts = zip(
            (cache.ids, cache.lengths),
            *encoded,
            self._encode_apart(other_words.tolist())
        )
        cache = _EncodedWords(
            pa.concat_arrays([cache.texts, new_words]), *map(np.concatenate, parts)
        )
        if cache.texts.nbytes <= self._memory.remembered_bytes:
            self._known = cache
        return (
            cache.ids,
            lengths_to_offsets(cache.lengths)[indices],
            cache.lengths[indices],
        )

    def _encode_together(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode alphabetic words in one call, splitting the ids at each word's boundary token."""
        ids = np.array(self._ids("".join(words)), "<u4")
        markers = np.flatnonzero(self._is_marked.take(ids))
        if len(markers) != len(words):
            return self._encode_apart(words)
        bounds = np.concatenate(
            [[-1], markers] if self._suffix else [markers, [len(ids)]]
        )
        return ids, np.subtract(bounds[1:], bounds[:-1], dtype=np.int32)

    def _encode_apart(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = list(map(self._ids, words))
        return np.fromiter(chain.from_iterable(ids), "<u4"), np.fromiter(
            map(len, ids), np.int32
        )


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the byte positions where a word starts.

    A word starts at a space or newline after non-whitespace, or at a period or comma after an
    ASCII letter.
    """
    is_word_start = np.zeros(len(data) + 1, bool)
    prev, curr = data[:-1], data[1:]
    is_break = ((curr == ord(" ")) | (curr == ord("\n"))) & (prev > ord(" "))
    after_multibyte = np.flatnonzero(is_break & (prev >= 0x80))
    suffixes = data[after_multibyte - 1].astype(np.int32) << 8 | data[after_multibyte]
    is_break[after_multibyte[np.isin(suffixes, _UNICODE_SPACE_SUFFIXES)]] = False
    is_punctuation = ((curr == ord(".")) | (curr == ord(","))) & (
        (prev | 0x20) - ord("a") < 26
    )
    is_word_start[1:-1] = is_break | is_punctuation
    return is_word_start


def map_token_ids(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    map_fn: Callable[[pa.Array, np.ndarray, np.ndarray], pa.RecordBatch],
    schema: str,
    tokens_at_once: int = 2**20,
    memory: MemoryLimits = MemoryLimits(),
) -> DataFrame:
    """Tokenize documents in order and return the rows produced by ``map_fn``.

    ``map_fn`` is called on batches of whole documents with about ``tokens_at_once`` tokens in
    total. It receives the ``doc_id`` column, the concatenated token ids and the token count per
    document. Null text is treated as empty and encoded as just ``eos_id``. The tokenizer file is
    read on the driver and broadcast to the executors.
    """
    definition = Path(tokenizer_path).read_text("utf-8")
    broadcast = docs.sparkSession.sparkContext.broadcast({"definition": definition})

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = Encoder(
                broadcast.value["definition"], eos_id, memory
            )
        encoder = broadcast.value["encoder"]
        for batch in batches:
            sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
            for chunk in map(
                batch.__getitem__, split_into_batches(sizes, memory.batch_bytes)
            ):
                for rows, ids, counts in encoder.encode(chunk["text"], tokens_at_once):
                    yield map_fn(chunk["doc_id"][rows], ids, counts)
                pa.default_memory_pool().release_unused()

    return docs.select(col("doc_id").cast("bigint"), "text").mapInArrow(encode, schema)
