"""Byte-pair encoding and decoding with a public vocabulary file."""

from __future__ import annotations

import heapq
import json
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from orderscope.llm.shared import computed

#: The pieces inside which byte-level vocabularies merge.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Pieces whose ids a worker remembers; the memory is emptied when it is full.
REMEMBERED = 200_000


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: printable
    bytes stand for themselves, the others follow from U+0100."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(own)]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairs:
    """A byte-level BPE vocabulary in the ``tokenizers`` library's JSON format."""

    def __init__(self, vocabulary: str):
        file = json.loads(vocabulary)
        letters, ids = byte_letters(), file["model"]["vocab"]
        self.strings = {i: bytes(letters[c] for c in s) for s, i in ids.items()}
        self.first = [0] * 256
        for letter, byte in letters.items():
            self.first[byte] = ids[letter]
        pairs = (m if isinstance(m, list) else m.split(" ") for m in file["model"]["merges"])
        #: For two neighbouring ids: rank of their merge and the id it makes.
        self.merges = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(pairs)}
        added = {t["content"]: t["id"] for t in file["added_tokens"]}
        self.strings |= {i: s.encode() for s, i in added.items()}
        self.special = {s: np.uint32(i).tobytes() for s, i in added.items()}
        self.split_special = regex.compile("|".join(regex.escape(s) for s in sorted(added, key=len, reverse=True)) or "(?!)")
        self.pieces = regex.compile(PIECES)
        self.known: dict[str, bytes] = {}

    def merge(self, piece: bytes) -> list[int]:
        """Ids of one piece. The queue holds possible merges by rank, then place; an
        entry is stale when one of its two symbols has changed since."""
        ids: list[int | None] = [self.first[b] for b in piece]
        if len(ids) < 2:
            return ids
        after = [*range(1, len(ids)), -1]
        before = [*range(-1, len(ids) - 1)]
        merges, queue = self.merges, []
        for i in range(len(ids) - 1):
            if found := merges.get((ids[i], ids[i + 1])):
                queue.append((found[0], i, ids[i], ids[i + 1], found[1]))
        heapq.heapify(queue)
        while queue:
            _, i, left, right, made = heapq.heappop(queue)
            j = after[i]
            if ids[i] != left or j < 0 or ids[j] != right:
                continue
            ids[i], ids[j] = made, None
            k = after[i] = after[j]
            if k >= 0:
                before[k] = i
                if found := merges.get((made, ids[k])):
                    heapq.heappush(queue, (found[0], i, made, ids[k], found[1]))
            if (h := before[i]) >= 0 and (found := merges.get((ids[h], made))):
                heapq.heappush(queue, (found[0], h, ids[h], made, found[1]))
        return [i for i in ids if i is not None]

    def _new_piece(self, piece: str) -> bytes:
        ids = np.array(self.merge(piece.encode()), "<u4").tobytes()
        if len(self.known) >= REMEMBERED:
            self.known.clear()
        if len(piece) <= 40:
            self.known[piece] = ids
        return ids

    def _encode_plain(self, text: str) -> bytes:
        known, new = self.known, self._new_piece
        return b"".join([known.get(p) or new(p) for p in self.pieces.findall(text)])

    def encode(self, text: str) -> bytes:
        """Ids as little-endian 32-bit numbers."""
        out, start = [], 0
        for found in self.split_special.finditer(text):
            out += [self._encode_plain(text[start:found.start()]), self.special[found[0]]]
            start = found.end()
        return b"".join([*out, self._encode_plain(text[start:] if start else text)])

    def decode(self, ids: bytes) -> str:
        """Vocabulary strings joined; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.strings.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode(errors="replace")


@lru_cache(maxsize=2)
def _loaded(vocabulary: str) -> BytePairs:
    return BytePairs(vocabulary)


def encoded(df: DataFrame, vocabulary_file: str, text: str = "text", into: str = "ids") -> DataFrame:
    """``df`` with ``into``: the ids of the whole text as packed little-endian 32-bit
    numbers; empty for empty and null texts. Strings of special tokens in a text
    become their ids. The vocabulary is read once and sent to the executors."""
    with open(vocabulary_file, encoding="utf-8") as f:
        shared = df.sparkSession.sparkContext.broadcast(f.read())

    def start() -> Callable[[str | None], bytes]:
        pairs = _loaded(shared.value)
        return lambda t: pairs.encode(t or "")

    return computed(df, text, into, pa.binary(), start)


def decoded(df: DataFrame, vocabulary_file: str, ids: str = "ids", into: str = "decoded") -> DataFrame:
    """``df`` with ``into``: the text of packed ids; null ids give an empty text."""
    with open(vocabulary_file, encoding="utf-8") as f:
        shared = df.sparkSession.sparkContext.broadcast(f.read())

    def start() -> Callable[[bytes | None], str]:
        pairs = _loaded(shared.value)
        return lambda packed: pairs.decode(packed or b"")

    return computed(df, ids, into, pa.string(), start)
