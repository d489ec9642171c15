"""Linear-time, non-recursive suffix array construction with GSACA (Baier, 2016).

Suffixes are first sorted into groups by their longest Lyndon prefix. The order within each group is
then induced from the suffixes already placed. A group's id is its start index in the suffix array,
so comparing ids gives the order of the groups.
"""

from collections import defaultdict
from itertools import chain

import numpy as np

from tillbook.llm.arrays import lengths_to_offsets

# Group id of the empty suffix. It is stored last in the list of ids, so index -1 also maps to it.
_SENTINEL = -1


def build_suffix_array(text: bytes) -> np.ndarray:
    """Return the start positions of all non-empty suffixes of ``text`` in lexicographic order."""
    return np.fromiter(_emit_groups(*_build_lyndon_groups(text)), np.int64, len(text))


def _build_lyndon_groups(text: bytes) -> tuple[list[int], list[int]]:
    """Return each position's group id and the position of its previous smaller suffix (or -1).

    Suffixes are initially grouped by first byte, and groups are processed in descending order. A
    group is final by the time it is processed, and its prefix extends that of each previous smaller
    suffix. Those suffixes move to a new group at the end of their old one, ranking higher the more
    repetitions of the prefix follow them.
    """
    size = len(text)
    symbols = np.frombuffer(text, np.uint8)
    bucket_offsets = lengths_to_offsets(np.bincount(symbols))
    sorted_positions = np.argsort(symbols, kind="stable").tolist()
    group_ids = [*bucket_offsets[symbols].tolist(), _SENTINEL]
    prev_smaller, group_end = [0] * size, [0] * size
    # Lazy deletion: a reassigned position stays in its old member list and is skipped there.
    members: list[list[int] | None] = [None] * size
    for symbol in np.flatnonzero(np.diff(bucket_offsets)):
        start, end = bucket_offsets[symbol : symbol + 2].tolist()
        members[start], group_end[start] = sorted_positions[start:end], end

    for group_id in range(size - 1, -1, -1):
        if members[group_id] is None:
            continue
        # Positions move together if they have the same old group and prefix repetition count.
        moves = defaultdict(list)
        last_smaller = -1
        move_key = 0
        for position in members[group_id]:
            if group_ids[position] == group_id:
                smaller = position - 1
                while group_ids[smaller] >= group_id:
                    smaller = prev_smaller[smaller]
                prev_smaller[position] = smaller
                if smaller != last_smaller:
                    last_smaller = smaller
                    move_key = group_ids[smaller]
                    moves[move_key].append(smaller)
                elif smaller >= 0:
                    moves[move_key + size].append(moves[move_key].pop())
                    move_key += size
        members[group_id] = None
        for move_key in sorted(moves, reverse=True) if len(moves) > 1 else moves:
            if moved_positions := moves[move_key]:
                end = group_end[move_key % size]
                start = group_end[move_key % size] = end - len(moved_positions)
                members[start], group_end[start] = moved_positions, end
                for position in moved_positions:
                    group_ids[position] = start
    return group_ids, prev_smaller


def _emit_groups(group_ids: list[int], prev_smaller: list[int]) -> list[int]:
    """Fill the suffix array from left to right by induced sorting, overwriting ``group_ids``.

    For each placed suffix, every suffix whose Lyndon prefix ends just before it is written to the
    next free slot of its group. Those slots are always ahead of the current read position.
    """
    size = len(prev_smaller)
    suffix_array, fill_counts = [0] * size, [0] * size
    for suffix_start in chain([size], suffix_array):
        position = suffix_start - 1
        while (group_id := group_ids[position]) != _SENTINEL:
            suffix_array[group_id + fill_counts[group_id]] = position
            fill_counts[group_id] += 1
            group_ids[position] = _SENTINEL
            position = prev_smaller[position]
    return suffix_array
