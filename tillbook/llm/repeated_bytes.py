"""Exact substring deduplication: remove long repeated byte strings using suffix arrays.

A *window* is a substring of ``length`` bytes. Equal windows are adjacent in a suffix array, but an
array over the whole corpus does not fit on one machine. The text is therefore partitioned into many
small arrays so that equal windows are co-located:

1. A window's *anchor* (minimizer) is the minimum hash of its half-length substrings. Equal windows
   have equal anchors, and adjacent windows usually share one. If an anchor occurs only once in the
   corpus, its windows cannot be duplicates.
2. Each remaining anchor is keyed by its *home*, the first document that contains it. Windows with
   the same home are merged into text regions, and identical regions are deduplicated.
3. A suffix array over each home's regions identifies the duplicate windows.
4. An oversized home is split into partitions. Each partition is sorted independently, and 128-bit
   fingerprints of the distinct windows are then compared across partitions.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bool_and,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    inline,
    lit,
    pmod,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)

from tillbook.llm.arrays import iter_bytes, lengths_to_offsets, find_run_starts
from tillbook.llm.rows import ROW_KEY, row_key, materialise
from tillbook.llm.suffix_array import build_suffix_array
from tillbook.operators.joins import skew_safe_join, union_all

PARTITION_BYTES = 2**16
# Number of windows processed per chunk of text, which also bounds the length of a region.
CHUNK_WINDOWS = 2**15
_HASH_BASE = 0x9E3779B97F4A7C15
_DIGEST_BYTES = 16
_COMPARE_BATCH_SIZE = 256
# Record layout for comparing distinct windows across the partitions of a home.
_WINDOW_DTYPE = np.dtype(
    [
        ("fingerprint", "V16"),
        ("region", f"V{_DIGEST_BYTES}"),
        ("start", "<i4"),
        ("is_known", "?"),
    ]
)
_SPANS_SCHEMA = "region binary, start bigint, end bigint"
_PARTITION_RESULT_SCHEMA = pa.schema(
    {
        "region": pa.binary(),
        "start": pa.int64(),
        "end": pa.int64(),
        "home": pa.int64(),
        "bucket": pa.int64(),
        "windows": pa.binary(),
    }
)


def remove_repeated_bytes(
    docs: DataFrame, length: int, part_bytes: int = PARTITION_BYTES
) -> DataFrame:
    """Remove all bytes covered by a ``length``-byte substring that occurs more than once.

    Texts are compared as UTF-8 bytes, nulls are treated as empty, and substrings never cross
    documents. All occurrences are removed, including the first and any that overlap within a text.
    Every row is a document, even with a null or duplicate id, so duplicate rows match each other.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (``start``
    and exclusive ``end``), and the ``kept`` bytes, which may end mid-character. Other columns are
    ignored. ``part_bytes`` is the target size of each suffix array and does not affect the result.
    """
    data = coalesce(col("text").cast("binary"), lit(b"")).alias("data")
    texts = docs.select(*row_key(), "doc_id", data)
    regions = _find_candidate_regions(texts.drop("doc_id"), length)
    region_spans = _find_repeated_spans(regions, length, part_bytes)
    doc_spans = regions.join(region_spans, "region").selectExpr(
        *ROW_KEY, "origin + start AS start", "origin + end AS end"
    )
    spans = coalesce("spans", array())
    return texts.join(_merge_spans(doc_spans, *ROW_KEY), ROW_KEY, "left").select(
        "doc_id",
        F.length("data").cast("bigint").alias("n_bytes"),
        spans.alias("spans"),
        arrow_udf(_remove_spans, "binary")("data", spans).alias("kept"),
    )


def _merge_spans(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Merge each group's overlapping or adjacent intervals into a sorted ``spans`` array.

    Starts and ends are sorted separately; a gap occurs wherever a start exceeds the previous end.
    """
    # Binding both arrays to a lambda's argument keeps Spark from sorting them for every element.
    merge_expr = """transform(
        array(struct(sort_array(spans.start) AS starts, sort_array(spans.end) AS ends)),
        s -> zip_with(
            filter(s.starts, (at, i) -> i = 0 OR at > s.ends[i - 1]),
            filter(s.ends, (at, i) -> i + 1 = size(s.ends) OR s.starts[i + 1] > at),
            (first, stop) -> struct(first AS start, stop AS end)))[0]"""
    grouped = df.groupBy(*keys).agg(collect_set(struct("start", "end")).alias("spans"))
    return grouped.withColumn("spans", expr(merge_expr))


def _find_candidate_regions(texts: DataFrame, length: int) -> DataFrame:
    """Return regions that may contain duplicates, with ``data``, ``origin`` offset and ``home``.

    ``region`` is a digest of home and data. A window belongs to at most one region per home.
    """
    schema = (
        "row_id bigint, row_tag bigint, start int, end int, anchor bigint, places int"
    )
    anchor_runs = materialise(
        texts.mapInArrow(lambda batches: _iter_anchor_runs(batches, length), schema)
    )
    anchor_homes = (
        anchor_runs.groupBy("anchor")
        .agg(F.min("row_id").alias("home"), F.sum("places").alias("places"))
        .filter("places > 1")
    )
    candidate_runs = skew_safe_join(anchor_runs.drop("places"), anchor_homes, "anchor")
    merged = _merge_spans(
        candidate_runs, *ROW_KEY, "home", expr(f"start DIV {CHUNK_WINDOWS}")
    )
    candidate_spans = merged.select(*ROW_KEY, "home", inline("spans"))
    regions = texts.join(candidate_spans, ROW_KEY).selectExpr(
        *ROW_KEY,
        "home",
        "start AS origin",
        "substring(data, start + 1, end - start) AS data",
    )
    digest = unhex(sha2(expr("concat(binary(concat(home, ':')), data)"), 256))
    return materialise(
        regions.withColumn("region", substring(digest, 1, _DIGEST_BYTES))
    )


def _find_repeated_spans(regions: DataFrame, length: int, part_bytes: int) -> DataFrame:
    """Return the spans of duplicate windows in each distinct ``region``. Spans may overlap."""
    distinct = regions.groupBy("home", "region", "data").agg(
        (count("*") > 1).alias("is_copied")
    )
    # A duplicated region is removed in full, so skip homes that contain only duplicated regions.
    unresolved_homes = (
        distinct.groupBy("home")
        .agg(
            ceil(F.sum(F.length("data")) / part_bytes).alias("parts"),
            bool_and("is_copied").alias("is_decided"),
        )
        .filter("NOT is_decided")
    )
    # Suffix sorting is CPU-heavy on small inputs, so AQE must not coalesce partitions by size.
    num_partitions = int(regions.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_results = materialise(
        skew_safe_join(distinct, unresolved_homes, "home")
        .withColumn("part", pmod(xxhash64("region"), "parts"))
        .repartition(num_partitions, "home", "part")
        .groupBy("home", "part")
        .applyInArrow(
            lambda partition: _find_repeats_in_partition(partition, length),
            f"{_SPANS_SCHEMA}, home bigint, bucket bigint, windows binary",
        )
    )
    duplicate_regions = (
        regions.groupBy("region")
        .agg(
            lit(0).alias("start"),
            F.max(F.length("data")).alias("end"),
            count("*").alias("n"),
        )
        .filter("n > 1")
    )
    buckets = partition_results.filter("windows IS NOT NULL").groupBy("home", "bucket")
    cross_partition = buckets.applyInArrow(
        lambda bucket: _find_repeats_across_partitions(bucket, length), _SPANS_SCHEMA
    )
    span_dfs = [
        duplicate_regions,
        partition_results.dropna(subset="region"),
        cross_partition,
    ]
    return union_all(spans.select("region", "start", "end") for spans in span_dfs)


def _iter_anchor_runs(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield byte ranges of window runs that share an anchor, with its count (capped at 2)."""
    ngram_size = (length + 1) // 2
    chunk_size = CHUNK_WINDOWS + length - 1
    powers, inverses = (
        np.cumprod(np.full(chunk_size, base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
    )
    inverses *= _HASH_BASE
    positions = np.arange(chunk_size, dtype=np.uint64)
    position_mask = np.uint64(2 ** chunk_size.bit_length() - 1)

    def find_chunk_runs(chunk: bytes, offset: int) -> np.ndarray:
        sums = np.zeros(len(chunk) + 1, np.uint64)
        np.cumsum(np.frombuffer(chunk, np.uint8) * powers[: len(chunk)], out=sums[1:])
        hashes = (sums[ngram_size:] - sums[:-ngram_size]) * inverses[
            : len(sums) - ngram_size
        ]
        packed = hashes & ~position_mask | positions[: len(hashes)]
        min_pos = (
            _sliding_minimum(packed, length - ngram_size + 1) & position_mask
        ).view(np.int64)
        anchors = hashes.view(np.int64).take(min_pos)
        starts = find_run_starts(anchors)
        ends = np.append(starts[1:], len(anchors)) - 1
        counts = 1 + (min_pos[starts] != min_pos[ends])
        return np.array(
            [offset + starts, offset + ends + length, anchors[starts], counts]
        )

    for batch in batches:
        row_indices = []
        runs = [np.zeros((4, 0), np.int64)]
        for row_index, data in enumerate(iter_bytes(batch["data"])):
            for offset in range(0, len(data) - length + 1, CHUNK_WINDOWS):
                runs.append(find_chunk_runs(data[offset : offset + chunk_size], offset))
                row_indices += [row_index] * runs[-1].shape[1]
        start, end, anchor, counts = np.concatenate(runs, axis=1)
        keys = batch.select(ROW_KEY).take(np.array(row_indices, np.int64)).columns
        columns = [
            start.astype(np.int32),
            end.astype(np.int32),
            anchor,
            counts.astype(np.int32),
        ]
        yield pa.record_batch(
            [*keys, *columns], [*ROW_KEY, "start", "end", "anchor", "places"]
        )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _find_repeats_in_partition(partition: pa.Table, length: int) -> pa.Table:
    """Return a partition's duplicate spans, plus its distinct windows if the home was split."""
    regions = partition["data"].to_pylist()
    sizes = np.fromiter(map(len, regions), np.int64)
    text = b"".join(regions)
    offsets = lengths_to_offsets(sizes)
    region_indices = np.repeat(np.arange(len(regions)), sizes)
    is_window_start = np.arange(len(text)) + length <= offsets[region_indices + 1]
    # Dropping suffixes that are too short for a window keeps equal windows adjacent.
    suffixes = build_suffix_array(text)
    suffixes = suffixes[is_window_start[suffixes]]
    equals_prev = _equals_previous_window(text, suffixes, length)
    windows = np.zeros(len(text), _WINDOW_DTYPE)
    windows["region"] = np.array(
        partition["region"].to_pylist(), _WINDOW_DTYPE["region"]
    ).repeat(sizes)
    windows["start"] = np.arange(len(text)) - offsets[region_indices]
    windows["is_known"][suffixes] = equals_prev[:-1] | equals_prev[1:]
    rows = _windows_to_spans(windows.compress(windows["is_known"]), length)
    home = partition["home"][0].as_py()
    num_partitions = partition["parts"][0].as_py()
    if num_partitions > 1:
        starts = np.sort(suffixes[~equals_prev[:-1]])
        digests = b"".join(
            xxhash.xxh3_128_digest(text[i : i + length]) for i in starts.tolist()
        )
        distinct = windows.take(starts)
        distinct["fingerprint"] = np.frombuffer(digests, "V16")
        buckets = np.frombuffer(digests, np.int64)[::2] % num_partitions
        order = np.argsort(buckets, kind="stable")
        for indices in np.split(order, find_run_starts(buckets[order])[1:]):
            bucket_key = {"home": home, "bucket": buckets[indices[0]]}
            rows.append(bucket_key | {"windows": distinct.take(indices).tobytes()})
    return pa.Table.from_pylist(rows, _PARTITION_RESULT_SCHEMA)


def _equals_previous_window(text: bytes, starts: np.ndarray, length: int) -> np.ndarray:
    """Return whether each window in ``starts`` equals the previous one, plus a trailing False."""
    windows = sliding_window_view(np.frombuffer(text, np.uint8), length)
    equals_prev = np.zeros(len(starts) + 1, bool)
    for offset in range(0, len(starts), _COMPARE_BATCH_SIZE):
        batch = windows[starts[offset : offset + _COMPARE_BATCH_SIZE + 1]]
        equals_prev[offset + 1 : offset + len(batch)] = (batch[1:] == batch[:-1]).all(
            axis=1
        )
    return equals_prev


def _find_repeats_across_partitions(bucket: pa.Table, length: int) -> pa.Table:
    """Return spans of cross-partition duplicates not already found within their own partition."""
    windows = np.frombuffer(b"".join(bucket["windows"].to_pylist()), _WINDOW_DTYPE)
    fingerprints = windows["fingerprint"].tolist()
    counts = np.fromiter(map(Counter(fingerprints).get, fingerprints), np.int64)
    rows = _windows_to_spans(
        windows.compress((counts > 1) & ~windows["is_known"]), length
    )
    return pa.Table.from_pylist(rows, _PARTITION_RESULT_SCHEMA).select(
        ["region", "start", "end"]
    )


def _windows_to_spans(windows: np.ndarray, length: int) -> list[dict]:
    """Merge overlapping or adjacent windows into rows of ``region``, ``start`` and ``end``.

    Windows must be grouped by region and sorted by start offset.
    """
    regions = windows["region"]
    starts = windows["start"]
    ends = starts + length
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (regions[1:] != regions[:-1]) | (starts[1:] > ends[:-1])
    return [
        {
            "region": regions[first].tobytes(),
            "start": starts[first],
            "end": ends[stop - 1],
        }
        for first, stop in pairwise(np.flatnonzero(is_boundary))
    ]


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def remove_from_text(data: bytes, text_spans: list[dict]) -> bytes:
        bounds = [
            0,
            *(offset for span in text_spans for offset in span.values()),
            len(data),
        ]
        return b"".join(
            data[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )

    return pa.array(
        map(remove_from_text, iter_bytes(texts), spans.to_pylist()),
        pa.binary(),
        size=len(texts),
    )
