"""Whole texts split into words at once, as bytes in numpy arrays.

Words are runs of digits, letters a to z and anything beyond ASCII; only A to Z are
brought to lower case. In UTF-8 every byte of a character beyond ASCII is at least
0x80, so a table of 256 bytes decides about each byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Text bytes that are split at a time, few enough for a processor's cache. A longer text is split alone.
SLICE_BYTES = 1 << 18

#: Each byte in lower case; 0 for bytes between words.
_LETTERS = bytes(b if b >= 0x80 or chr(b) in "0123456789abcdefghijklmnopqrstuvwxyz" else b + 32 if 0x41 <= b <= 0x5A else 0 for b in range(256))


class Words(NamedTuple):
    """All words of some texts, one after another."""

    data: np.ndarray    # each word followed by a space
    starts: np.ndarray  # where each word starts in data, then the length of data
    counts: np.ndarray  # words of each text

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """A number for each word, equal ones alike, and the distinct words by number, each
        with its space."""
        column = pa.Array.from_buffers(pa.binary(), len(self.starts) - 1, [None, pa.py_buffer(self.starts), pa.py_buffer(self.data)])
        coded = column.dictionary_encode()
        return coded.indices.to_numpy(), coded.dictionary


def slices(texts: pa.Array) -> Iterator[list[bytes]]:
    """The texts in order, in parts of about ``SLICE_BYTES``; nulls are empty."""
    part, size = [], 0
    for text in texts.cast(pa.binary()):
        part.append(text.as_py() or b"")
        size += len(part[-1])
        if size >= SLICE_BYTES:
            yield part
            part, size = [], 0
    if part:
        yield part


def split(texts: list[bytes]) -> Words:
    """The words of one slice."""
    letters = np.frombuffer(bytearray(b"\n".join([b"", *texts, b""]).translate(_LETTERS)), np.uint8)
    inside = letters != 0
    starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    ends = np.flatnonzero(inside[:-1] & ~inside[1:]) + 1
    letters[ends] = ord(" ")
    inside[ends] = True
    bounds = np.cumsum([1, *(len(t) + 1 for t in texts)])
    return Words(letters[inside], np.concatenate([[0], np.cumsum(ends - starts + 1)]).astype(np.int32), np.diff(np.searchsorted(starts, bounds)))
