"""The words of many texts as numpy arrays: where each lies, and its bytes eight at a time."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))

# Bits of the first 0 to 8 bytes of a block.
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)


def letter_table(ascii_letters: bytes) -> np.ndarray:
    """Which bytes belong to words: the given ones and all bytes of characters beyond ASCII."""
    table = np.zeros(256, dtype=bool)
    table[list(ascii_letters)] = True
    table[128:] = True
    return table


class Words:
    """Words of UTF-8 ``texts`` after lower-casing A to Z; a null text has none.

    ``starts`` and ``ends`` are places in ``data``, and word ``firsts[i]`` is
    the first of text ``i`` or of a later one.  The arrays take about fifteen
    times the memory of the texts.
    """

    def __init__(self, texts: Iterable[bytes | None], letters: np.ndarray):
        texts = [t or b"" for t in texts]
        # A zero byte before each text parts neighbours; the last block may reach beyond the end.
        self.data = b"\0".join([b"", *texts, bytes(8)]).translate(_LOWER)
        inside = letters[np.frombuffer(self.data, dtype=np.uint8)]
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        self.starts, self.ends = edges[::2], edges[1::2]
        self.firsts = np.searchsorted(self.starts, np.cumsum([0, *(len(t) + 1 for t in texts)]))
        self._blocks = np.ndarray(len(self.data) - 7, dtype=np.uint64, buffer=self.data, strides=(1,))

    def __len__(self) -> int:
        return len(self.starts)

    def texts(self) -> np.ndarray:
        """The text of each word."""
        return np.repeat(np.arange(len(self.firsts) - 1), np.diff(self.firsts))

    def block(self, k: int, words: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Bytes ``8 * k`` to ``8 * k + 7`` of words, zero beyond their ends."""
        at = np.minimum(self.starts[words] + 8 * k, self.ends[words])
        return self._blocks[at] & _FIRST_BYTES[np.minimum(self.ends[words] - at, 8)]


def in_portions(texts: np.ndarray, size: int) -> Iterable[slice]:
    """Ranges of neighbouring texts of about ``size`` bytes; a longer text is one range."""
    begin, held = 0, 0
    for i, t in enumerate(texts):
        held += len(t or b"")
        if held >= size:
            yield slice(begin, i + 1)
            begin, held = i + 1, 0
    if begin < len(texts):
        yield slice(begin, len(texts))
