"""Sets of five-word shingles as sorted 64-bit numbers, for whole columns of texts.

Words are runs of anything but ASCII white space, with A-Z in lower case. Texts
with fewer than five words have one shingle, their whole sequence; texts without
words have none. Shingles are hashed to 64 bits.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from revlake.llm.encoding import CUT_BYTES, row_blocks
from revlake.llm.pretokens import text_bytes

WORDS = 5
_RANDOM = np.random.default_rng(20240229)
_VALUE_OF_BYTE = _RANDOM.integers(1 << 63, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_VALUE_OF_BYTE[65:91] = _VALUE_OF_BYTE[97:123]
_WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    return np.concatenate([[np.uint64(1)], np.full(n - 1, base, np.uint64)]).cumprod(dtype=np.uint64)


_UP, _DOWN = _powers(_BASE, 2 * CUT_BYTES), _powers(_INVERSE, 2 * CUT_BYTES)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits; one-to-one."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def word_hashes(raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word, and the number of words in each row."""
    n = len(raw)
    if not n:
        return np.empty(0, np.uint64), np.zeros(len(bounds) - 1, np.int64)
    up, down = (_UP, _DOWN) if n < len(_UP) else (_powers(_BASE, n + 1), _powers(_INVERSE, n + 1))
    white = _WHITE[raw]
    edge = np.empty(n, bool)
    edge[0] = True
    np.not_equal(white[1:], white[:-1], out=edge[1:])
    edge[bounds[bounds < n]] = True
    at = np.append(np.flatnonzero(edge), n)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_VALUE_OF_BYTE[raw] * up[:n], dtype=np.uint64)])
    real = ~white[at[:-1]]
    start, end = at[:-1][real], at[1:][real]
    own = mixed((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))
    return own, np.diff(np.searchsorted(start, bounds))


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Each text's shingles, repeated ones too and unsorted; null counts as empty."""
    raw, bounds = text_bytes(texts.fill_null(""))
    sets: list[np.ndarray] = []
    for a, b in row_blocks(bounds, CUT_BYTES):
        words, counts = word_hashes(raw[bounds[a]:bounds[b]], bounds[a:b + 1] - bounds[a])
        ends = np.concatenate([[0], np.cumsum(counts)]).tolist()
        runs = np.zeros(max(0, len(words) - WORDS + 1), np.uint64)
        for k in range(WORDS):
            runs = runs * np.uint64(_BASE) + words[k:k + len(runs)]
        runs = mixed(runs)
        for low, high in zip(ends, ends[1:]):
            if high - low >= WORDS:
                sets.append(runs[low:high - WORDS + 1])
            else:
                short = np.full(int(high > low), high - low, np.uint64)
                for word in words[low:high]:
                    short = mixed(short * np.uint64(_BASE) + word)
                sets.append(short)
    return sets
