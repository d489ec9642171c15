"""Re-Pair grammar compression of token ids (Larsson and Moffat, 2000), with random access.

Symbols below the number of terminals represent token ids. Each higher symbol represents a pair of
earlier symbols. A pass replaces many frequent pairs at once; where two overlap, the more frequent
takes precedence, as it would with sequential replacement.
"""

from dataclasses import dataclass

import numpy as np

from tillbook.llm.arrays import lengths_to_offsets, find_run_starts

# Storing a rule costs as much as four symbols, and each use saves one.
MIN_USES = 5
# Maximum number of candidate pairs in the first pass. The quota quadruples with each pass.
_INITIAL_PAIR_QUOTA = 512
_UINT16_SYMBOL_LIMIT = 2**16


def select_symbol_dtype(num_terminals: int, num_rules: int = 0) -> np.dtype:
    """Return uint16 if terminals use at most 75% of its range and the rules fit, else uint32."""
    fits_uint16 = (
        num_terminals <= 0.75 * _UINT16_SYMBOL_LIMIT
        and num_terminals + num_rules < _UINT16_SYMBOL_LIMIT
    )
    return np.dtype("<u2" if fits_uint16 else "<u4")


@dataclass(frozen=True)
class Grammar:
    """A compressed sequence of token ids.

    ``terminals`` holds the distinct token ids, ``rules`` one pair of symbols per row, and
    ``rule_lengths`` the number of token ids each rule expands to.
    """

    terminals: np.ndarray
    rules: np.ndarray
    rule_lengths: np.ndarray
    sequence: np.ndarray

    @property
    def nbytes(self) -> int:
        """Total size of the four arrays in bytes."""
        return sum(array.nbytes for array in vars(self).values())

    def decode(self, start: int, stop: int) -> np.ndarray:
        """Decode the token ids in ``[start, stop)``, expanding only symbols that overlap it."""
        first_rule = len(self.terminals)
        lengths = np.concatenate([np.ones(first_rule, np.int64), self.rule_lengths])
        offsets = lengths_to_offsets(lengths.take(self.sequence))
        token_ids = np.empty(max(min(stop, offsets[-1]) - start, 0), "<u4")
        symbols = self.sequence
        positions = offsets[:-1] - start
        while len(symbols):
            if len(token_ids) < offsets[-1]:
                overlaps = (positions < len(token_ids)) & (
                    positions + lengths.take(symbols) > 0
                )
                symbols = symbols[overlaps]
                positions = positions[overlaps]
            is_rule = symbols >= first_rule
            terminal_idx = np.flatnonzero(~is_rule)
            rule_idx = np.flatnonzero(is_rule)
            token_ids[positions.take(terminal_idx)] = self.terminals.take(
                symbols.take(terminal_idx)
            )
            left, right = self.rules.take(symbols.take(rule_idx) - first_rule, axis=0).T
            positions = positions.take(rule_idx)
            symbols = np.concatenate([left, right])
            positions = np.concatenate([positions, positions + lengths.take(left)])
        return token_ids


def compress(token_ids: np.ndarray) -> Grammar:
    """Repeatedly replace frequent pairs with new symbols until no new rule would save space.

    Symbols are widened to uint32 when the rules exhaust the uint16 range. If the extra rules do not
    offset the cost of wider symbols, the smaller grammar from before widening is returned.
    """
    in_use = np.bincount(token_ids) > 0
    terminals = np.flatnonzero(in_use).astype("<u4")
    dtype = select_symbol_dtype(len(terminals))
    sequence = (np.cumsum(in_use) - 1).astype(dtype).take(token_ids)
    rules = np.empty((0, 2), dtype)
    lengths = np.ones(len(terminals), "<u4")
    quota, grammars = _INITIAL_PAIR_QUOTA, []
    while len(sequence) > MIN_USES:
        free_symbols = np.iinfo(sequence.dtype).max - len(lengths)
        sequence, pairs, num_candidates = _replace_pairs(
            sequence, len(lengths), min(quota, free_symbols)
        )
        rules = np.concatenate([rules, pairs])
        lengths = np.concatenate([lengths, lengths[pairs].sum(axis=1, dtype="<u4")])
        if not len(pairs) and num_candidates < min(quota, free_symbols):
            break
        if not len(pairs) and num_candidates == free_symbols:
            grammars.append(
                Grammar(terminals, rules, lengths[len(terminals) :], sequence)
            )
            rules = rules.astype("<u4")
            sequence = sequence.astype("<u4")
        quota *= 4
    dtype = select_symbol_dtype(len(terminals), len(rules))
    final = Grammar(
        terminals,
        rules.astype(dtype),
        lengths[len(terminals) :],
        sequence.astype(dtype),
    )
    return min([*grammars, final], key=lambda grammar: grammar.nbytes)


def _replace_pairs(
    sequence: np.ndarray, next_symbol: int, quota: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Run one pass; return the shortened sequence, the new rules and the candidate pair count."""
    # View each pair of adjacent symbols as a single integer of twice the width.
    width = sequence.itemsize
    pairs = np.ndarray(
        len(sequence) - 1, f"<u{2 * width}", sequence, strides=(width,)
    ).copy()
    frequent_pairs = _find_most_frequent_pairs(pairs, quota)
    ranks = _lookup_pair_ranks(frequent_pairs, pairs)
    # All pairs in a run of one symbol have the same rank, so break ties by even position.
    priority = 2 * ranks
    priority[1::2] += 1
    is_selected = ranks < len(frequent_pairs)
    is_selected[1:] &= priority[1:] < priority[:-1]
    is_selected[:-1] &= priority[:-1] < priority[1:]
    positions = np.flatnonzero(is_selected)
    ranks = ranks.take(positions)
    has_min_uses = np.bincount(ranks, minlength=len(frequent_pairs)) >= MIN_USES
    replace_idx = np.flatnonzero(has_min_uses.take(ranks))
    positions = positions.take(replace_idx)
    ranks = ranks.take(replace_idx)
    sequence[positions] = (
        (next_symbol - 1 + np.cumsum(has_min_uses)).astype(sequence.dtype).take(ranks)
    )
    keep_mask = np.ones(len(sequence), bool)
    keep_mask[1:][positions] = False
    rules = frequent_pairs[has_min_uses].view(sequence.dtype).reshape(-1, 2)
    return sequence.compress(keep_mask), rules, len(frequent_pairs)


def _find_most_frequent_pairs(pairs: np.ndarray, quota: int) -> np.ndarray:
    sorted_pairs = np.sort(pairs)
    # Keep n - MIN_USES + 1 copies of a pair that occurs n times, dropping pairs below MIN_USES.
    shifted = sorted_pairs[MIN_USES - 1 :]
    repeated = shifted[shifted == sorted_pairs[: len(shifted)]]
    starts = find_run_starts(repeated)
    counts = np.diff(starts, append=len(repeated))
    # Break ties with a seeded shuffle. A regular order could select just one pair in a long span.
    shuffled = np.random.default_rng(0).permutation(len(starts))
    return repeated[
        starts[shuffled[np.argsort(-counts[shuffled], kind="stable")[:quota]]]
    ]


def _lookup_pair_ranks(frequent_pairs: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Return each pair's index in ``frequent_pairs``, or that array's length if not found.

    Uses one hash table lookup. On a collision, the less frequent pair is deferred to a later pass.
    """
    hash_bits = (16 * len(frequent_pairs) + 1).bit_length()
    word_bits = 8 * pairs.itemsize

    def hash_pairs(values: np.ndarray) -> np.ndarray:
        return values * (0x9E3779B97F4A7C15 >> (64 - word_bits)) >> (
            word_bits - hash_bits
        )

    table = np.full(2**hash_bits, len(frequent_pairs), np.int32)
    np.minimum.at(
        table,
        hash_pairs(frequent_pairs),
        np.arange(len(frequent_pairs), dtype=np.int32),
    )
    ranks = table.take(hash_pairs(pairs))
    is_mismatch = np.append(frequent_pairs, pairs[:1]).take(ranks) != pairs
    return np.maximum(ranks, is_mismatch * np.int32(len(frequent_pairs)))
