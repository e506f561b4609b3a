"""Re-Pair grammar compression (Larsson and Moffat, 1999) of one bounded shard of token ids.

Frequent pairs of adjacent symbols are repeatedly replaced by nonterminals until no pair is frequent enough to offset
the cost of its rule. Each round replaces many pairs at once; where two overlap, the more frequent one has priority. A
rare pair can never become frequent, so each round examines only the candidate occurrences left by the previous one.
"""

import struct
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np

from tallyfield.llm.batches import TOKEN_ID_DTYPE, lengths_to_offsets

# Storing a rule costs as much as three symbols, and each use saves one.
MIN_PAIR_COUNT = 4

# Header: terminal count, rule count, top-level symbol count, and the bit width of an expansion length.
_HEADER_FORMAT = "<QQQB"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def pack_bits(values: np.ndarray, width: int) -> bytes:
    """Pack unsigned values into ``width`` bits each: one plane per whole byte, then one per remaining bit."""
    byte_planes = [
        (values >> shift).astype(np.uint8) for shift in range(0, width - 7, 8)
    ]
    bit_planes = [
        np.packbits((values >> shift).astype(np.uint8) & 1)
        for shift in range(width // 8 * 8, width)
    ]
    return b"".join(byte_planes + bit_planes)


def unpack_bits(
    data: memoryview, count: int, width: int
) -> tuple[np.ndarray, memoryview]:
    """Read ``count`` values written by :func:`pack_bits` from the start of ``data``; return them and the remaining bytes."""
    values, offset = np.zeros(count, np.uint32), 0
    for shift in [*range(0, width - 7, 8), *range(width // 8 * 8, width)]:
        is_byte = shift + 8 <= width
        plane = np.frombuffer(
            data[offset : (offset := offset + (count if is_byte else -(-count // 8)))],
            np.uint8,
        )
        values |= (plane if is_byte else np.unpackbits(plane, count=count)).astype(
            np.uint32
        ) << shift
    return values, data[offset:]


def _find_frequent_pairs(
    keys: np.ndarray, key_bits: int, min_count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the keys that occur at least ``min_count`` times, their counts, and each input's index among them or -1.

    ``keys`` is sorted in place.
    """
    index_bits = len(keys).bit_length()
    if key_bits + index_bits <= 64:
        # Packing the index into each key's low bits and sorting directly is several times faster than argsort.
        order = np.arange(len(keys))
        keys <<= index_bits
        keys |= order.view(np.uint64)
        keys.sort()
        np.bitwise_and(keys.view(np.int64), 2**index_bits - 1, out=order)
        keys >>= index_bits
    else:
        order = keys.argsort()
        keys.sort()
    # A key equals the one ``min_count - 1`` positions later for a contiguous range at the start of each frequent run.
    is_frequent = np.concatenate(
        [[False], keys[min_count - 1 :] == keys[: 1 - min_count], [False]]
    )
    bounds = np.flatnonzero(is_frequent[1:] != is_frequent[:-1])
    bounds[1::2] += min_count - 1
    run_lengths = np.diff(bounds, prepend=0, append=len(keys))
    run_pair_ids = np.full(len(run_lengths), -1, np.int32)
    pair_ids = np.empty(len(keys), np.int32)
    run_pair_ids[1::2] = np.arange(len(bounds) // 2)
    pair_ids[order] = np.repeat(run_pair_ids, run_lengths)
    return keys[bounds[::2]], run_lengths[1::2], pair_ids


def _merge_priorities(pairs: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Prioritize pairs by count magnitude, breaking ties by hash to avoid long chains of merges blocking one another."""
    return np.frexp(counts)[1].astype(np.uint32) << 27 | (
        pairs * _HASH_MULTIPLIER >> 37
    ).astype(np.uint32)


def _select_merge_positions(priorities: np.ndarray, overlaps: np.ndarray) -> np.ndarray:
    """Select the occurrences that outrank both overlapping neighbors; in a run of one symbol, select every second one."""
    repeats = np.flatnonzero(overlaps & (priorities[1:] == priorities[:-1])) + 1
    run_starts = np.maximum.accumulate(repeats * (np.diff(repeats, prepend=-1) > 1))
    priorities[repeats[(repeats - run_starts) % 2 == 0]] = 0
    is_blocked = np.zeros(len(priorities), bool)
    is_blocked[:-1] = overlaps & (priorities[:-1] < priorities[1:])
    is_blocked[1:] |= overlaps & (priorities[1:] <= priorities[:-1])
    return np.flatnonzero(~is_blocked)


@dataclass(frozen=True, eq=False)
class Grammar:
    """A straight-line grammar whose ``sequence`` expands to the token ids of a shard.

    Symbols below ``n_terminals`` are token ids. Symbol ``n_terminals + i`` stands for the two symbols ``rules[:, i]``
    and expands to ``lengths[i]`` ids.
    """

    n_terminals: int
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, min_count: int = MIN_PAIR_COUNT) -> Self:
        """Compress fewer than 2**31 ids, each below 2**31. A rule must replace at least ``min_count`` occurrences."""
        symbols = ids.astype(np.uint32)
        is_active = np.ones(len(ids), bool)
        n_terminals = n_symbols = int(symbols.max(initial=0)) + 1
        if min_count < 2 or max(n_terminals, len(ids)) > 2**31:
            raise ValueError(
                "a rule needs two uses, and a shard's ids and their number must stay below 2**31"
            )
        rules = [np.zeros((2, 0), np.uint32)]
        lengths = np.ones(1, np.uint32)
        # A symbol is stored at the position of its first id; a pair occurrence is the positions of its two symbols.
        left = np.arange(len(ids) - 1)
        right = left + 1
        while len(left) >= min_count:
            symbol_bits = n_symbols.bit_length()
            keys = np.left_shift(symbols.take(left), symbol_bits, dtype=np.uint64)
            keys |= symbols.take(right)
            pairs, counts, pair_ids = _find_frequent_pairs(
                keys, 2 * symbol_bits, min_count
            )
            candidates = np.flatnonzero(pair_ids >= 0)
            left = left.take(candidates)
            right = right.take(candidates)
            pair_ids = pair_ids.take(candidates)

            overlaps = right[:-1] == left[1:]
            merges = _select_merge_positions(
                _merge_priorities(pairs, counts).take(pair_ids), overlaps
            )
            # Defer a pair if most of its occurrences are blocked, as those would otherwise get a duplicate rule.
            is_accepted = np.bincount(
                pair_ids.take(merges), minlength=len(pairs)
            ) >= np.maximum(min_count, counts // 2)
            merges = merges.compress(is_accepted.take(pair_ids.take(merges)))
            if not len(merges):
                break
            symbols[left.take(merges)] = (
                n_symbols - 1 + np.cumsum(is_accepted, dtype=np.uint32)
            ).take(pair_ids.take(merges))
            is_active[right.take(merges)] = False
            new_rules = np.stack(
                np.divmod(pairs[is_accepted], 2**symbol_bits)
            ).astype(np.int64)
            rules.append(new_rules.astype(np.uint32))
            lengths = np.append(
                lengths,
                lengths.take(new_rules - n_terminals + 1, mode="clip").sum(
                    axis=0, dtype=np.uint32
                ),
            )
            n_symbols += new_rules.shape[1]

            merges_with_successor = merges.compress(
                np.append(overlaps, False).take(merges)
            )
            left[merges_with_successor + 1] = left.take(merges_with_successor)
            remaining = np.flatnonzero(is_active.take(right))
            left = left.take(remaining)
            right = right.take(remaining)
        return cls(
            n_terminals, np.hstack(rules), lengths[1:], symbols.compress(is_active)
        )

    @cached_property
    def _sizes(self) -> np.ndarray:
        return np.append(1, self.lengths)

    def _size_of(self, symbols: np.ndarray) -> np.ndarray:
        return self._sizes.take(
            np.subtract(symbols, self.n_terminals - 1, dtype=np.int64), mode="clip"
        )

    @cached_property
    def _starts(self) -> np.ndarray:
        return lengths_to_offsets(self._size_of(self.sequence))

    def __len__(self) -> int:
        return int(self._starts[-1])

    def expand(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Decode the ids in ``[start, stop)``, using the rule lengths to expand only the symbols that overlap the range."""
        start = max(start, 0)
        stop = len(self) if stop is None else min(stop, len(self))
        ids = np.empty(max(stop - start, 0), TOKEN_ID_DTYPE)
        is_partial = stop - start < len(self)
        if start >= stop:
            return ids
        symbol_range = slice(
            np.searchsorted(self._starts, start, "right") - 1,
            np.searchsorted(self._starts, stop),
        )
        symbols = self.sequence[symbol_range]
        offsets = self._starts[symbol_range] - start
        while len(symbols):
            # Nonterminals are written too; each is overwritten by its leftmost descendant in a later iteration.
            in_bounds = offsets >= 0 if is_partial else slice(None)
            ids[offsets[in_bounds]] = symbols[in_bounds]
            nonterminal_idx = np.flatnonzero(symbols >= self.n_terminals)
            children = self.rules.take(
                symbols.take(nonterminal_idx) - self.n_terminals, axis=1
            )
            offsets = offsets.take(nonterminal_idx)
            symbols = children.ravel()
            offsets = np.concatenate([offsets, offsets + self._size_of(children[0])])
            if is_partial:
                overlaps_range = (offsets < len(ids)) & (
                    offsets + self._size_of(symbols) > 0
                )
                symbols = symbols[overlaps_range]
                offsets = offsets[overlaps_range]
        return ids

    def to_bytes(self) -> bytes:
        """Serialize as a header followed by the rules, their lengths and the sequence, each bit-packed at minimal width."""
        n_rules = len(self.lengths)
        length_bits = int(self.lengths.max(initial=0)).bit_length()
        symbol_bits = (self.n_terminals + n_rules - 1).bit_length()
        parts = (
            (self.rules.ravel(), symbol_bits),
            (self.lengths, length_bits),
            (self.sequence, symbol_bits),
        )
        header = struct.pack(
            _HEADER_FORMAT, self.n_terminals, n_rules, len(self.sequence), length_bits
        )
        return b"".join([header, *(pack_bits(*part) for part in parts)])

    @classmethod
    def from_bytes(cls, data: bytes | memoryview) -> Self:
        """Deserialize a grammar written by :meth:`to_bytes`."""
        n_terminals, n_rules, n_symbols, length_bits = struct.unpack_from(
            _HEADER_FORMAT, data
        )
        symbol_bits = (n_terminals + n_rules - 1).bit_length()
        rules, remaining = unpack_bits(
            memoryview(data)[struct.calcsize(_HEADER_FORMAT) :],
            2 * n_rules,
            symbol_bits,
        )
        lengths, remaining = unpack_bits(remaining, n_rules, length_bits)
        return cls(
            n_terminals,
            rules.reshape(2, n_rules),
            lengths,
            unpack_bits(remaining, n_symbols, symbol_bits)[0],
        )
