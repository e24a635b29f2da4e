"""Token counts of whole texts without writing any token.

Tokens never reach over the space before a word, so a text's tokens are those of its
words, each taken with the signs that stand at it, and few such words make up most of
any text. Their token counts are found once and sent to all tasks as one string and one
byte per word. A worker encodes each other word when it first meets it and remembers its
count, so words are never shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderscope.llm.bpe import BytePairs
from orderscope.llm.word_bytes import slices

#: Entries of the table of frequent words. It decides only about speed; words outside it
#: are counted just as exactly.
FREQUENT_WORDS = 1 << 15
#: Words that a worker remembers besides the table, and the longest among them.
REMEMBERED, REMEMBERED_LENGTH = 1 << 19, 40
#: A space after other white space belongs to it and starts no word.
_INNER_SPACE = re.compile(
    rb"(?:[\t-\r\x1c- ]|\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80) ")


class SpacedWords(NamedTuple):
    """The words of some texts, split at spaces only."""

    number: np.ndarray  # of each word's distinct form
    distinct: pa.Array  # by number, each with a space behind it
    first: np.ndarray   # the place of each text's first word, which has no space before it


def spaced_words(texts: list[bytes]) -> SpacedWords:
    data = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
    ends = np.concatenate([[0], np.flatnonzero(data == ord(" ")) + 1]).astype(np.int32)
    coded = pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(data)]).dictionary_encode()
    starts = np.cumsum([0, *(len(t) + 1 for t in texts[:-1])])
    return SpacedWords(coded.indices.to_numpy(), coded.dictionary, np.searchsorted(ends, starts))


class Merges:
    """A vocabulary's merges as arrays, to count the tokens of many pieces at once."""

    def __init__(self, pairs: BytePairs):
        self.pairs, self.first = pairs, np.array(pairs.first, np.int64)
        found = sorted((left << 32 | right, rank, made) for (left, right), (rank, made) in pairs.merges.items())
        self.keys, self.ranks, made = np.array([*found, (np.iinfo(np.int64).max, 0, 0)], np.int64).T.copy()
        self.never = len(found)
        self.made = np.empty(len(made), np.int64)
        self.made[self.ranks[:-1]] = made[:-1]

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << 32 | right
        at = np.searchsorted(self.keys, key)
        return np.where(self.keys[at] == key, self.ranks[at], self.never)

    def tokens(self, pieces: list[bytes]) -> np.ndarray:
        """Tokens of each piece. Pieces of one length merge in step: each turn every piece
        that still can joins its lowest-ranked pair, the leftmost of equal ones."""
        out, sizes = np.zeros(len(pieces), np.int64), np.array([*map(len, pieces)], np.int64)
        for size in np.unique(sizes[sizes > 0]):
            rows = np.flatnonzero(sizes == size)
            if size > REMEMBERED_LENGTH:
                out[rows] = [len(self.pairs.merge(pieces[i])) for i in rows]
                continue
            ids = self.first[np.frombuffer(b"".join([pieces[i] for i in rows]), np.uint8).reshape(-1, size)]
            ranks = self.rank(ids[:, :-1], ids[:, 1:])
            while len(rows):
                out[rows] = ids.shape[1]
                if ids.shape[1] == 1:
                    break
                best = ranks.argmin(axis=1)
                lowest = ranks[np.arange(len(rows)), best]
                go = lowest < self.never
                rows, ids, ranks, best, lowest = rows[go], ids[go], ranks[go], best[go], lowest[go]
                each = np.arange(len(rows))
                ids[each, best] = self.made[lowest]
                keep = np.ones(ids.shape, bool)
                keep[each, best + 1] = False
                ids = ids[keep].reshape(len(rows), keep.shape[1] - 1)
                ranks = ranks[keep[:, 1:]].reshape(len(rows), keep.shape[1] - 2)
                after, before = best < ranks.shape[1], best > 0
                i, j = each[after], best[after]
                ranks[i, j] = self.rank(ids[i, j], ids[i, j + 1])
                i, j = each[before], best[before]
                ranks[i, j - 1] = self.rank(ids[i, j - 1], ids[i, j])
        return out


class TokenCounts:
    """Tokens of words. ``words`` and ``counts`` are the table of frequent ones, each with a
    space behind it; others are encoded when they are met, and remembered with their pieces
    until there are too many."""

    def __init__(self, pairs: BytePairs, words: list[bytes] = (), counts: bytes = b""):
        self.pairs, self.merges = pairs, Merges(pairs)
        self.special = re.compile(b"|".join(re.escape(s.encode()) for s in pairs.special) or b"(?!)")
        self.words, self.counts = pa.array(words, pa.binary()), np.frombuffer(counts, np.uint8)
        self.recent: dict[str, int] = {}
        self.pieces: dict[str, int] = {}

    def encoded(self, texts: list[str]) -> list[int]:
        """Tokens of each of some short texts."""
        split = [self.pairs.pieces.findall(t) for t in texts]
        if len(self.pieces) > REMEMBERED:
            self.pieces.clear()
        new = [*{p for pieces in split for p in pieces if p not in self.pieces}]
        self.pieces.update(zip(new, self.merges.tokens([p.encode() for p in new]).tolist()))
        return [sum(map(self.pieces.__getitem__, pieces)) for pieces in split]

    def of_words(self, words: list[str]) -> list[int]:
        """Tokens of each word with a space before it."""
        if len(self.recent) > REMEMBERED:
            self.recent.clear()
        new = [w for w in words if w not in self.recent]
        self.recent.update(zip(new, self.encoded([f" {w}" for w in new])))
        return [*map(self.recent.__getitem__, words)]

    def of_all(self, texts: list[bytes]) -> np.ndarray:
        """Tokens of each of some whole texts. A special token's string counts as one token.
        Texts with wider gaps between words are split into pieces as a whole."""
        parts = [self.special.split(t) for t in texts]
        plain = [p for own in parts for p in own]
        whole = [i for i, t in enumerate(plain) if _INNER_SPACE.search(t)]
        gaps = dict(zip(whole, self.encoded([plain[i].decode() for i in whole])))
        words = spaced_words([b"" if i in gaps else t for i, t in enumerate(plain)])
        found = pc.fill_null(pc.index_in(words.distinct, value_set=self.words), -1).to_numpy()
        counts, others = np.zeros(len(found), np.int64), np.flatnonzero(found < 0)
        counts[found >= 0] = self.counts[found[found >= 0]]
        counts[others] = self.of_words([w[:-1].decode() for w in words.distinct.take(pa.array(others)).to_pylist()])
        each = counts[words.number]
        each[words.first] = self.encoded(["" if i in gaps else t.partition(b" ")[0].decode() for i, t in enumerate(plain)])
        total = np.add.reduceat(each, words.first)
        total[whole] = [*gaps.values()]
        starts = np.cumsum([0, *map(len, parts[:-1])])
        return np.add.reduceat(total, starts) + np.array([len(own) - 1 for own in parts])


def frequent(docs: DataFrame, text: str = "text") -> list[bytes]:
    """The most frequent words of all documents, each with a space behind it. Every task goes
    through its whole texts, forgets rare words when it holds too many, and sends only its own
    most frequent ones."""

    def top(counted: list[pa.Table], n: int) -> pa.Table:
        sums = pa.concat_tables(counted).group_by("word").aggregate([("n", "sum")]).rename_columns(["word", "n"])
        return sums.take(pc.select_k_unstable(sums, n, [("n", "descending")]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [pa.table({"word": pa.array([], pa.binary()), "n": pa.array([], pa.int64())})]
        for part in (p for batch in batches for p in slices(batch.column(0))):
            words = spaced_words(part)
            held.append(pa.table({"word": words.distinct, "n": np.bincount(words.number, minlength=len(words.distinct))}))
            if sum(map(len, held)) > 2 * REMEMBERED:
                held = [top(held, REMEMBERED)]
        yield from top(held, FREQUENT_WORDS).to_batches()

    sums = docs.select(text).mapInArrow(count, "word binary, n long").where(F.octet_length("word") <= REMEMBERED_LENGTH) \
        .groupBy("word").agg(F.sum("n").alias("n"))
    return [bytes(r["word"]) for r in sums.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).collect()]


@lru_cache(maxsize=1)
def _loaded(vocabulary: str, words: bytes, counts: bytes) -> TokenCounts:
    return TokenCounts(BytePairs(vocabulary), [w + b" " for w in words.split(b" ")[:-1]], counts)


def with_token_count(docs: DataFrame, vocabulary_file: str, text: str = "text", into: str = "n_tokens") -> DataFrame:
    """``docs`` with ``into`` (replaced if it exists): the number of tokens of the whole text,
    without any added at its ends; 0 for null and empty texts. ``vocabulary_file`` is a
    byte-level vocabulary in the ``tokenizers`` library's JSON format."""
    with open(vocabulary_file, encoding="utf-8") as f:
        vocabulary = f.read()
    known, words = TokenCounts(BytePairs(vocabulary)), frequent(docs, text)
    # A word has at most one token per byte, so every count fits in a byte.
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, b"".join(words), bytes(known.of_words([w[:-1].decode() for w in words]))))

    @F.arrow_udf("bigint")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = _loaded(*shared.value)
        for texts in batches:
            yield pa.array(np.concatenate([np.empty(0, np.int64), *map(known.of_all, slices(texts))]))

    return docs.withColumn(into, count(text))
