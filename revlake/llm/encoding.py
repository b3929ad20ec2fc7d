"""Token ids of whole texts, encoded with a public tokenizer.

``TextEncoder`` gives exactly the ids that the tokenizers library gives for
``encode(text, add_special_tokens=False)``, without truncation or padding. It
cuts a column of texts into pre-tokens (see ``pretokens``), lets the library
encode each distinct pre-token once per worker, and puts the ids together.
Texts outside that module's scope go to the library whole.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from revlake.llm import pretokens
from revlake.llm.workers import held

#: Bytes of text that are cut at once: small enough for a core's cache.
CUT_BYTES = 300_000
#: Bytes of text whose distinct pre-tokens are looked up at once.
LOOKUP_BYTES = 12_000_000
#: Pre-tokens that a worker remembers; beyond it, it starts afresh.
REMEMBERED = 2_000_000

SPACED_PATTERN = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}
WORDS_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def tokenizer_text(path: str | None, name: str) -> str:
    """The tokenizer file at ``path``, or file ``name`` in $TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def split_mode(config: dict) -> bool | None:
    """Which ``pretokens.cuts`` mode a tokenizer file asks for; None: neither."""
    before, normal = config.get("pre_tokenizer") or {}, config.get("normalizer")
    if before == SPACED_PATTERN and normal is None:
        return True
    steps = before.get("pretokenizers") or [{}]
    kinds = [x.get("type") for x in (normal or {}).get("normalizers", [])]
    if (steps[0].get("pattern") == {"Regex": WORDS_PATTERN} and steps[0].get("invert")
            and kinds == ["NFC", "Replace", "Lowercase"]):
        return False
    return None


def row_blocks(bounds: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges of about ``size`` bytes, one row at least."""
    low, rows = 0, len(bounds) - 1
    while low < rows:
        high = max(low + 1, int(np.searchsorted(bounds, bounds[low] + size, side="right")) - 1)
        yield low, high
        low = high


def gather(values: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The slices ``values[start:start + count]``, end to end."""
    ends = np.cumsum(counts)
    if not len(ends) or not ends[-1]:
        return values[:0]
    return values[np.repeat(starts - ends + counts, counts) + np.arange(ends[-1])]


class PretokenIds:
    """The ids of every pre-token that this worker has met."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], limit: int = REMEMBERED):
        self.encode, self.limit = encode, limit
        self.clear()

    def clear(self) -> None:
        self.words = pa.array([], pa.large_binary())
        self.starts = self.counts = np.empty(0, np.int64)
        self.ids = np.empty(0, np.uint32)

    def find(self, words: pa.Array) -> np.ndarray:
        """Where each of these distinct words stands in ``starts`` and ``counts``."""
        at = pc.index_in(words, value_set=self.words)
        if at.null_count:
            if len(self.words) and len(self.words) + at.null_count > self.limit:
                self.clear()
                return self.find(words)
            new = words.filter(at.is_null())
            ids = self.encode(new.cast(pa.large_string()).to_pylist())
            counts = np.fromiter(map(len, ids), np.int64, len(ids))
            flat = np.fromiter((i for x in ids for i in x), np.uint32, int(counts.sum()))
            known = len(self.words)
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(counts) - counts])
            self.counts = np.concatenate([self.counts, counts])
            self.ids = np.concatenate([self.ids, flat])
            self.words = pa.concat_arrays([self.words, new])
            found = at.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
            found[at.is_null().to_numpy(zero_copy_only=False)] = known + np.arange(len(new))
            return found
        return at.to_numpy().astype(np.int64)


class TextEncoder:
    """Encodes columns of texts; ``find`` and ``whole`` do the parts by themselves.

    ``pretoken_ids`` encodes a list of pre-tokens and ``whole`` a full text;
    both default to the tokenizers library.
    """

    def __init__(self, tokenizer_json: str, pretoken_ids=None, whole=None):
        config = json.loads(tokenizer_json)
        self.spaced = split_mode(config)
        self.special = tuple(x["content"] for x in config["added_tokens"])
        self.vocabulary = 1 + max([*config["model"]["vocab"].values(), *(x["id"] for x in config["added_tokens"])])
        if pretoken_ids is None:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            from tokenizers import Tokenizer

            library = Tokenizer.from_str(tokenizer_json)
            library.no_truncation()
            library.no_padding()
            pretoken_ids = lambda words: [x.ids for x in library.encode_batch_fast(words, add_special_tokens=False)]
            whole = lambda text: library.encode(text, add_special_tokens=False).ids
        self.whole = whole
        self.known = PretokenIds(pretoken_ids)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, end to end, and the number of each text; null counts as empty."""
        raw, bounds = pretokens.text_bytes(texts.fill_null(""))
        parts = [self._encode(raw[bounds[a]:bounds[b]], bounds[a:b + 1] - bounds[a])
                 for a, b in row_blocks(bounds, LOOKUP_BYTES)]
        if not parts:
            return np.empty(0, np.uint32), np.empty(0, np.int64)
        return np.concatenate([x[0] for x in parts]), np.concatenate([x[1] for x in parts])

    def _encode(self, raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if self.spaced is None:
            simple = np.zeros(len(bounds) - 1, bool)
        else:
            simple = pretokens.simple_rows(raw, bounds, self.special)
        if simple.all():
            return self._simple(raw, bounds)
        rows: list[np.ndarray] = [np.empty(0, np.uint32)] * len(simple)
        easy = np.flatnonzero(simple)
        if len(easy):
            ids, counts = self._simple(np.concatenate([raw[bounds[i]:bounds[i + 1]] for i in easy]),
                                       np.concatenate([[0], np.cumsum(np.diff(bounds)[easy])]))
            for i, own in zip(easy, np.split(ids, np.cumsum(counts)[:-1])):
                rows[i] = own
        for i in np.flatnonzero(~simple):
            rows[i] = np.array(self.whole(raw[bounds[i]:bounds[i + 1]].tobytes().decode()), np.uint32)
        return np.concatenate(rows), np.fromiter(map(len, rows), np.int64, len(rows))

    def _simple(self, raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        words, counts = pretoken_column(raw, bounds, self.spaced)
        distinct = words.dictionary_encode()
        found = self.known.find(distinct.dictionary)[distinct.indices.to_numpy()]
        lengths = self.known.counts[found]
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(counts)])]
        return gather(self.known.ids, self.known.starts[found], lengths), np.diff(ends)


def pretoken_column(raw: np.ndarray, bounds: np.ndarray, spaced: bool) -> tuple[pa.Array, np.ndarray]:
    """The pre-tokens of simple rows, in order, and how many each row has."""
    at, counted = [], []
    for a, b in row_blocks(bounds, CUT_BYTES):
        own, real = pretokens.cuts(raw[bounds[a]:bounds[b]], bounds[a:b + 1] - bounds[a], spaced)
        at.append(own + bounds[a])
        counted.append(real)
    starts = np.concatenate(at) if at else np.empty(0, np.int64)
    real = np.concatenate(counted) if counted else np.empty(0, bool)
    words = pretokens.pieces(raw, starts)
    if not spaced:
        words, starts = words.filter(pa.array(real)), starts[real]
    return words, np.diff(np.searchsorted(starts, bounds))


def worker_encoder(tokenizer_json: str) -> TextEncoder:
    """This worker's encoder, kept from task to task."""
    return held(TextEncoder, tokenizer_json)
