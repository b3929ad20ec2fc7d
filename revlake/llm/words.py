"""Words of whole texts, a column at a time, and values looked up by word."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from revlake.llm import pretokens
from revlake.llm.encoding import CUT_BYTES, REMEMBERED, row_blocks

#: A word: letters, with the marks that stand on them.
WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*")


def word_column(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words in order, in lower case, dictionary-encoded, and how many each text has."""
    raw, bounds = pretokens.text_bytes(texts.fill_null(""))
    simple = pretokens.simple_rows(raw, bounds)
    parts, counts = [], np.zeros(len(texts), np.int64)
    for a, b in row_blocks(bounds, CUT_BYTES):
        own, part = bounds[a:b + 1] - bounds[a], raw[bounds[a]:bounds[b]]
        if simple[a:b].all():
            start, end = pretokens.runs(pretokens.kinds(part) == pretokens.LETTER, own)
            counts[a:b] = np.diff(np.searchsorted(start, own))
            # Words and what lies between them alternate as slices of the same bytes.
            offsets = np.append(np.stack([start, end], axis=1).ravel(), end[-1:])
            if len(start):
                both = pa.Array.from_buffers(pa.large_binary(), 2 * len(start), [None, pa.py_buffer(offsets), pa.py_buffer(part)])
                parts.append(both.take(pa.array(np.arange(0, 2 * len(start), 2))).cast(pa.large_string()))
        else:
            rows = [WORD.findall(part[x:y].tobytes().decode()) for x, y in zip(own, own[1:])]
            counts[a:b] = [len(r) for r in rows]
            parts.append(pa.array([w for r in rows for w in r], pa.large_string()))
    words = pa.concat_arrays(parts) if parts else pa.array([], pa.large_string())
    words = words.dictionary_encode()
    lower = pc.utf8_lower(words.dictionary).dictionary_encode()  # spellings of one word become one
    return pa.DictionaryArray.from_arrays(lower.indices.take(words.indices), lower.dictionary), counts


def row_sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of consecutive groups of rows."""
    totals = np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0, dtype=np.float64)])
    return np.diff(totals[np.concatenate([[0], np.cumsum(counts)])], axis=0)


class WordValues:
    """A row of numbers for each word, computed once in a worker."""

    def __init__(self, compute: Callable[[list[str]], np.ndarray], width: int, limit: int = REMEMBERED // 2):
        self.compute, self.limit = compute, limit
        self.words, self.values = pa.array([], pa.large_string()), np.empty((0, width), np.float32)

    def of(self, words: pa.Array) -> np.ndarray:
        at = pc.index_in(words, value_set=self.words)
        known = at.is_valid().to_numpy(zero_copy_only=False)
        found = np.empty((len(words), self.values.shape[1]), np.float32)
        found[known] = self.values[at.drop_null().to_numpy()]
        if at.null_count:
            new = pc.unique(words.filter(at.is_null()))
            values = self.compute(new.to_pylist())
            found[~known] = values[pc.index_in(words.filter(at.is_null()), value_set=new).to_numpy()]
            if len(self.words) + len(new) > self.limit:
                self.words, self.values = new, values
            else:
                self.words = pa.concat_arrays([self.words, new])
                self.values = np.concatenate([self.values, values])
        return found
