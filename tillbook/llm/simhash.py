"""Near-duplicate detection using SimHash (Charikar, 2002) and a byte-position inverted index.

Two 64-bit fingerprints within Hamming distance d match in at least 8 - d bytes. The index maps each
(position, byte) to a posting list of fingerprints. Pairs that share enough posting lists become
candidates and are verified against their exact distance.

In a single corpus-wide index, each posting list would hold 1/256 of all fingerprints, so the index
is partitioned into *cells* by a blocking key. At least half of the matching bytes fall in the same
half of the fingerprint, so blocking on that many bytes of one half guarantees that every
near-duplicate pair shares a cell. Large cells are split further into *tiles*. Each tile emits a
spanning forest of its matches rather than every matching pair.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import batched, combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_list,
    expr,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    struct,
    xxhash64,
)

from tillbook.llm.arrays import iter_bytes
from tillbook.llm.rows import ROW_KEY, row_key, materialise
from tillbook.operators.graph import connected_components
from tillbook.operators.joins import skew_safe_join

SEED = 42
# Target number of fingerprints per slice of a cell. Each tile compares two slices.
SLICE_SIZE = 128
_FINGERPRINT_BYTES = 8
_SHINGLE_BATCH_SIZE = 2**16


def fingerprint(text: Column | str, shingle_words: int) -> Column:
    """Compute a text's SimHash: the bits set in more than half of its shingles' XXH64 hashes.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than
    ``shingle_words`` words is a single shingle. Null or blank text has fingerprint 0.
    """

    @arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        digests = b"".join(
            _compute_fingerprint(data, shingle_words) for data in iter_bytes(texts)
        )
        return pa.array(np.frombuffer(digests, "<i8"))

    return simhash(text)


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    ``component_id`` is the smallest id in the row's connected component, where edges connect
    fingerprints within Hamming distance ``max_distance``. Rows with null ids are included, but
    ``component_id`` is null only if every id in the component is null. Duplicate rows are
    preserved, and texts without words form one component. Other columns are ignored.
    """
    grouped_df = _assign_group_representatives(docs, shingle_words, max_distance)
    return grouped_df.select(
        "doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group in :func:`find_near_duplicate_groups`.

    The retained row is the group's representative, whose ``doc_id`` is the ``component_id``.
    """
    grouped_df = _assign_group_representatives(docs, shingle_words, max_distance)
    duplicates_df = grouped_df.filter(
        "row_id != leader.row_id OR row_tag != leader.row_tag"
    ).select(*ROW_KEY)
    keyed_df = docs.select(struct("*").alias("row"), *row_key())
    row_num = row_number().over(Window.partitionBy(*ROW_KEY).orderBy("row_id"))
    distinct_df = keyed_df.withColumn("copy", row_num).filter("copy = 1")
    return distinct_df.join(materialise(duplicates_df), ROW_KEY, "left_anti").select(
        "row.*"
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, slice_size: int = SLICE_SIZE
) -> DataFrame:
    """Return edges (``a``, ``b``) between distinct ``fingerprint`` values.

    The edges give the same connected components as the set of all pairs within ``max_distance``.
    """
    if not 0 <= max_distance < _FINGERPRINT_BYTES:
        raise ValueError(
            f"max_distance must be from 0 to {_FINGERPRINT_BYTES - 1}, or no byte need agree"
        )
    blocking_positions = _get_blocking_positions(max_distance)
    masks = np.array(
        [sum(0xFF << 8 * i for i in positions) for positions in blocking_positions],
        np.uint64,
    ).view(np.int64)
    entries_df = fingerprints.select(
        "fingerprint", posexplode(lit(masks.tolist())).alias("choice", "mask")
    ).selectExpr("fingerprint", "choice", "fingerprint & mask AS cell")
    candidate_cells_df = (
        entries_df.groupBy("choice", "cell").count().filter("count > 1")
    )
    tiles_df = (
        skew_safe_join(entries_df, candidate_cells_df, ["choice", "cell"])
        .withColumn("slices", ceil(col("count") / slice_size))
        .withColumn("own", pmod(xxhash64("fingerprint"), "slices"))
        .withColumn("other", expr("explode(sequence(0, slices - 1))"))
        .groupBy("choice", "cell", least("own", "other"), greatest("own", "other"))
        .agg(collect_list("fingerprint").alias("members"))
    )

    def build_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = [
                edge
                for mask_index, members in zip(
                    batch["choice"].to_pylist(), batch["members"]
                )
                for edge in _link_tile(
                    members.as_py(), blocking_positions[mask_index], max_distance
                )
            ]
            yield pa.record_batch(
                list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"]
            )

    return tiles_df.select("choice", "members").mapInArrow(
        build_edges, "a bigint, b bigint"
    )


def _assign_group_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key, id, fingerprint and group representative.

    The ``leader`` column holds the key and id of the row with the smallest key in the group.
    """
    fingerprint_col = fingerprint("text", shingle_words).alias("fingerprint")
    keyed_df = materialise(docs.select(*row_key(), "doc_id", fingerprint_col))
    # Collapse all documents with the same fingerprint into a single graph node.
    representative = F.min(struct(*ROW_KEY, "doc_id")).alias("leader")
    fingerprints_df = materialise(keyed_df.groupBy("fingerprint").agg(representative))
    edges_df = materialise(
        find_near_duplicate_edges(fingerprints_df, max_distance).distinct()
    )
    components_df = connected_components(edges_df).withColumnRenamed(
        "node", "fingerprint"
    )
    connected_df = materialise(fingerprints_df.join(components_df, "fingerprint"))
    representatives_df = connected_df.groupBy("component").agg(
        F.min("leader").alias("leader")
    )
    merged_df = skew_safe_join(
        connected_df.drop("leader"), representatives_df, "component"
    ).drop("component")
    singletons_df = fingerprints_df.join(connected_df, "fingerprint", "left_anti")
    return skew_safe_join(keyed_df, singletons_df.unionByName(merged_df), "fingerprint")


def _compute_fingerprint(data: bytes, shingle_words: int) -> bytes:
    words = data.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for shingles in batched(map(b" ".join, zip(*shifted)), _SHINGLE_BATCH_SIZE):
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little")
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint32)
        num_shingles += len(hashes)
    return np.packbits(2 * bit_counts > num_shingles, bitorder="little").tobytes()


def _get_blocking_positions(max_distance: int) -> list[tuple[int, ...]]:
    """Return each blocking key's byte positions. Near-duplicates match on at least one key."""
    key_size = (_FINGERPRINT_BYTES - max_distance + 1) // 2
    halves = batched(range(_FINGERPRINT_BYTES), _FINGERPRINT_BYTES // 2)
    return [positions for half in halves for positions in combinations(half, key_size)]


def _link_tile(
    members: list[int], key_positions: tuple[int, ...], max_distance: int
) -> list[tuple]:
    """Cluster a tile with union-find and link each component's smallest member to the others."""
    free_positions = [
        position
        for position in range(_FINGERPRINT_BYTES)
        if position not in key_positions
    ]
    min_matches = _FINGERPRINT_BYTES - max_distance - len(key_positions)
    # If no additional bytes need to match, index the blocking key so every pair is a candidate.
    indexed_positions = free_positions if min_matches else key_positions
    postings: dict[tuple[int, int], list[int]] = defaultdict(list)
    parents = {member: member for member in members}

    def find_root(member: int) -> int:
        while parents[member] != member:
            parents[member] = member = parents[parents[member]]
        return member

    for member in members:
        match_counts: Counter[int] = Counter()
        for position in indexed_positions:
            posting_list = postings[position, member >> 8 * position & 0xFF]
            match_counts.update(posting_list)
            posting_list.append(member)
        for candidate, matches in match_counts.items():
            if (
                matches >= min_matches
                and ((member ^ candidate) % 2**64).bit_count() <= max_distance
            ):
                min_root, max_root = sorted((find_root(member), find_root(candidate)))
                parents[max_root] = min_root
    return [
        (find_root(member), member) for member in members if find_root(member) != member
    ]
