"""Split text into pre-tokens, a whole Arrow column at a time.

Byte-pair tokenizers first cut a text into pre-tokens (words with their
leading space, digit runs, punctuation runs) and then encode each pre-token
by itself, so equal pre-tokens always get equal ids. Finding the cuts with
array operations on the column's UTF-8 bytes, and encoding each distinct
pre-token once, is several times faster than encoding text by text.

The cuts follow the two split patterns that public byte-pair vocabularies use:

``spaced``  ``'s|'t|'re|'ve|'m|'ll|'d| ?L+| ?N+| ?O+|\\s+(?!\\S)|\\s+``
``words``   ``'s|'t|'re|'ve|'m|'ll|'d|L+|N|O+`` after lower-casing, white space dropped

with L letters, N numbers and O everything else but white space. Characters
from U+0300 on (combining marks, other scripts, emoji) are left to the caller,
because normalisation can join them with their neighbours.
"""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa

LETTER, NUMBER, OTHER, SPACE = 0, 1, 2, 3
#: First code point that ``simple_rows`` turns down; below it, every character
#: is one or two bytes long and no normalisation form changes it.
FIRST_COMPLEX = 0x300
WHITE_SPACE = "\t\n\x0b\x0c\r \x85\xa0"


def _char_class(code: int) -> int:
    char = chr(code)
    if char in WHITE_SPACE:
        return SPACE
    return {"L": LETTER, "N": NUMBER}.get(unicodedata.category(char)[0], OTHER)


CLASS_OF = np.array([_char_class(c) for c in range(FIRST_COMPLEX)], np.uint8)
_CLASS_OF_BYTE = np.concatenate([CLASS_OF[:128], np.full(128, OTHER, np.uint8)])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column without nulls, and its row bounds."""
    texts = texts.cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]] if data else np.empty(0, np.uint8)
    return raw, bounds - bounds[0]


def rows_with(marks: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Per row, whether one of the sorted byte positions ``marks`` lies in it."""
    found = np.searchsorted(marks, bounds)
    return found[1:] > found[:-1]


def simple_rows(raw: np.ndarray, bounds: np.ndarray, special: tuple[str, ...] = ()) -> np.ndarray:
    """Per row, whether ``cuts`` may handle it.

    Rows with characters from U+0300 on, with U+0130 (lower-cased to two
    characters) or with the text of a special token are not simple.
    """
    hard = raw >= 0xCC
    dotted = np.flatnonzero(raw == 0xC4)
    hard[dotted[raw[dotted + 1] == 0xB0]] = True
    for text in special:
        head = text.encode()[:2]
        at = np.flatnonzero(raw[:-1] == head[0])
        hard[at[raw[at + 1] == head[1]]] = True
    return ~rows_with(np.flatnonzero(hard), bounds)


def kinds(raw: np.ndarray) -> np.ndarray:
    """The character class of every byte; OTHER from U+0300 on."""
    kind = _CLASS_OF_BYTE[raw]
    lead = np.flatnonzero(raw >= 0xC0)
    lead = lead[(raw[lead] < 0xCC) & (lead + 1 < len(raw))]
    kind[lead] = kind[lead + 1] = CLASS_OF[((raw[lead].astype(np.int64) & 0x1F) << 6) | (raw[lead + 1] & 0x3F)]
    return kind


def runs(marked: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of marked bytes; none crosses a row bound."""
    n = len(marked)
    edge = np.ones(n + 1, bool)
    np.not_equal(marked[1:], marked[:-1], out=edge[1:n])
    edge[bounds] = True
    at = np.flatnonzero(edge)
    real = marked[at[:-1]]
    return at[:-1][real], at[1:][real]


def cuts(raw: np.ndarray, bounds: np.ndarray, spaced: bool) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets at which pre-tokens start, and which of them count.

    The pre-tokens lie end to end, so each ends where the next one starts. In
    ``words`` mode (``spaced=False``) runs of white space are among them and do
    not count. No pre-token crosses a row bound.
    """
    n = len(raw)
    if not n:
        return np.empty(0, np.int64), np.empty(0, bool)
    kind = kinds(raw)
    first = np.zeros(n + 1, bool)  # first bytes of rows
    first[bounds] = True
    first = first[:n]
    start = np.empty(n, bool)
    start[0] = True
    np.not_equal(kind[1:], kind[:-1], out=start[1:])
    start |= first
    apostrophe = np.flatnonzero((raw == 0x27) & start)

    if spaced:
        # The last white space before other text is a pre-token of its own, or
        # with a blank, the start of the next one.
        white = kind == SPACE
        last = np.flatnonzero(white[:-1] & ~white[1:] & ~first[1:])
        blank = last[raw[last] == 0x20]
        start[blank + 1] = False
        two = last[raw[last] >= 0x80]
        start[last[raw[last] < 0x80]] = True
        start[two - 1] = True
        apostrophe = apostrophe[start[apostrophe]]
    else:
        digit = kind == NUMBER
        start |= digit & ((raw < 0x80) | (raw >= 0xC0))

    # Contractions: the apostrophe keeps one or two letters, the rest starts anew.
    end = bounds[np.searchsorted(bounds, apostrophe, side="right")]
    fold = 0 if spaced else 0x20
    padded = np.concatenate([raw, np.zeros(3, np.uint8)])
    one = np.where(apostrophe + 1 < end, padded[apostrophe + 1] | fold, 0)
    two = np.where(apostrophe + 2 < end, padded[apostrophe + 2] | fold, 0)
    short = np.isin(one, np.frombuffer(b"stmd", np.uint8))
    long = (((one == ord("r")) | (one == ord("v"))) & (two == ord("e"))) | ((one == ord("l")) & (two == ord("l")))
    start[apostrophe[short | long] + 1] = False
    after = np.concatenate([apostrophe[short] + 2, apostrophe[long] + 3])
    start[after[after < n]] = True

    at = np.flatnonzero(start)
    return at, np.ones(len(at), bool) if spaced else kind[at] != SPACE


def pieces(raw: np.ndarray, at: np.ndarray) -> pa.Array:
    """The pre-tokens that start at ``at``, as binary values over the same bytes."""
    offsets = np.append(at, len(raw))
    return pa.Array.from_buffers(pa.large_binary(), len(at), [None, pa.py_buffer(offsets), pa.py_buffer(raw)])
