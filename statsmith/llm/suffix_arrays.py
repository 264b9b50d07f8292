"""Suffix arrays and common prefixes of byte strings, in numpy."""

from __future__ import annotations

import numpy as np

# Symbols packed into the first sorting key: 257**7 fits 64 bits.
FIRST_KEY = 7

# Positions whose common prefixes are computed side by side.
LANES = 2048


def join_segments(segments: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All segments as one array of symbols 1..256, a 0 after each, and the symbols left in each position's segment."""
    data = np.frombuffer(b"\0".join([*segments, b""]), dtype=np.uint8).astype(np.int16) + 1
    sizes = np.fromiter(map(len, segments), dtype=np.int64, count=len(segments))
    ends = np.cumsum(sizes + 1) - 1
    data[ends] = 0
    return data, np.repeat(ends, sizes + 1) - np.arange(len(data))


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Start positions in the order of their first ``depth`` symbols or more.

    Larsson and Sadakane's refinement: suffixes sorted by their first ``h``
    symbols are sorted by ``2h`` by looking up the rank of the suffix that
    starts ``h`` later, and only groups that still hold several suffixes are
    sorted again.
    """
    n = len(data)
    padded = np.concatenate([data, np.zeros(FIRST_KEY, dtype=data.dtype)])
    key = np.zeros(n, dtype=np.int64)
    for k in range(FIRST_KEY):
        key = key * 257 + padded[k : k + n]
    order = np.argsort(key)
    rank = np.zeros(n + 1, dtype=np.int64)  # the entry past the end stays lowest

    def number(places: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Give the suffixes at sorted ``places`` the first place of their group; return places still shared."""
        new = np.r_[True, keys[1:] != keys[:-1]]
        first = np.flatnonzero(new)
        rank[order[places]] = np.repeat(places[first], np.diff(np.r_[first, len(places)])) + 1
        return places[~(new & np.r_[new[1:], True])]

    shared, h = number(np.arange(n), key[order]), FIRST_KEY
    while h < depth and len(shared):
        at = order[shared]
        key = rank[at] * (n + 2) + rank[np.minimum(at + h, n)]
        again = np.argsort(key)
        order[shared] = at[again]
        shared, h = number(shared, key[again]), 2 * h
    # Suffixes equal to this depth follow each other by position.
    at = order[shared]
    order[shared] = at[np.argsort(rank[at] * (n + 2) + at)]
    return order


def common_prefixes(data: np.ndarray, left: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """For each position, the symbols it shares with its predecessor in ``order``, up to ``most``.

    Kasai's rule: moving one position on loses at most one shared symbol, so
    comparison goes on where it stopped.  It holds while the old predecessor,
    moved on too, still comes first; as ``order`` is by the first symbols
    only, that is looked up.  The text is cut into lanes that move on together.
    """
    n = len(data)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    place = np.empty(n + 1, dtype=np.int64)
    place[order], place[n] = np.arange(n), n
    padded = np.concatenate([np.maximum(data - 1, 0).astype(np.uint8), np.zeros(most + 16, dtype=np.uint8)])
    words = np.lib.stride_tricks.as_strided(padded, (len(padded) - 8, 8), (1, 1)).copy().view("<u8").ravel()
    out = np.zeros(n, dtype=np.int64)
    step = -(-n // LANES)
    starts = np.arange(0, n, step)
    shared = np.zeros(len(starts), dtype=np.int64)
    other = np.full(len(starts), -1)
    for move in range(step):
        at = starts + move
        if at[-1] >= n:
            at = at[:-1]
            starts, shared, other = starts[:-1], shared[:-1], other[:-1]
        shared = np.where((other >= 0) & (place[other + 1] < place[at]), shared, 0)
        other = before[at]
        limit = np.minimum(np.minimum(left[at], np.where(other < 0, 0, left[other])), most)
        shared = np.minimum(np.maximum(shared - 1, 0), limit)
        active = np.flatnonzero(shared < limit)
        while len(active):
            done = shared[active]
            differ = words[at[active] + done] ^ words[other[active] + done]
            # Equal bytes are the low zero bytes of the difference.
            equal = np.where(differ == 0, 8, np.bitwise_count((differ & (~differ + np.uint64(1))) - np.uint64(1)) // 8)
            shared[active] = np.minimum(done + equal, limit[active])
            active = active[(equal == 8) & (shared[active] < limit[active])]
        out[at] = shared
    return out


def repeated_windows(segments: list[bytes], length: int) -> list[np.ndarray]:
    """For each segment, the starts of its ``length``-byte strings that start anywhere else in the segments."""
    if not segments:
        return []
    data, left = join_segments(segments)
    order = suffix_array(data, length)
    prefixes = common_prefixes(data, left, order, length)
    found = prefixes[order] >= length
    repeated = np.zeros(len(data), dtype=bool)
    repeated[order[found]] = True
    repeated[order[:-1][found[1:]]] = True
    starts = np.flatnonzero(repeated)
    begin = np.cumsum([0, *[len(s) + 1 for s in segments]])
    cuts = np.searchsorted(starts, begin)
    return [starts[a:b] - o for a, b, o in zip(cuts, cuts[1:], begin)]
