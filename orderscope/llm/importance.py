"""Resampling documents towards a target collection by importance.

Words and runs of up to three words are hashed to a fixed number of buckets, counted
over all documents and over the target texts. The log ratio of the two frequencies is
a bucket's gain; a document's weight is the sum over its features. Adding Gumbel noise
to the weights and taking the highest sums draws documents without replacement, in
proportion to their importance.

Features of equal length form a matrix of bytes whose checksums are updated together,
one byte of all features at a time, so hashing costs a few array operations per slice.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderscope.llm.word_bytes import Words, slices, split
from orderscope.operators.ordering import with_position

BUCKETS = 10_000
LONGEST_RUN = 3
#: Longer words are few and hardly two have the same length, so they are hashed one by one.
MATRIX_WIDTH = 256


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, table >> 1 ^ 0xEDB88320, table >> 1)
    return table.astype(np.uint32)


_CRC = _crc_table()


def extended(crcs: np.ndarray, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Each CRC-32 after the bytes of ``data`` from its start on. Ranges of one size form a
    matrix with a row per byte, and each row updates all checksums at once."""
    out = np.empty(len(crcs), np.uint32)
    order = np.argsort(sizes.astype(np.uint16) if sizes.max(initial=0) < 1 << 16 else sizes, kind="stable")
    for same in np.split(order, np.flatnonzero(np.diff(sizes[order])) + 1):
        if not len(same):
            continue
        size, begins = int(sizes[same[0]]), starts[same]
        if size > MATRIX_WIDTH:
            out[same] = [zlib.crc32(data[a:a + size].tobytes(), int(c)) for a, c in zip(begins, crcs[same])]
            continue
        state = ~crcs[same]
        for column in data[begins + np.arange(size, dtype=begins.dtype)[:, None]]:
            state = _CRC[state.astype(np.uint8) ^ column] ^ state >> 8
        out[same] = ~state
    return out


def features(words: Words, buckets: int = BUCKETS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of 1, 2 and 3 words: the text and the bucket of every run.

    Distinct words are hashed once. A longer run goes on from the checksum of the run
    without its last word, so only that word's bytes are read again."""
    text = np.repeat(np.arange(len(words.counts)), words.counts)
    if not len(text):
        return
    number, distinct = words.numbered()
    ends = np.frombuffer(distinct.buffers()[1], np.int32)[:len(distinct) + 1]
    letters = np.frombuffer(distinct.buffers()[2], np.uint8)
    crc = extended(np.zeros(len(distinct), np.uint32), letters, ends[:-1], np.diff(ends) - 1)[number]
    yield text, (crc % buckets).astype(np.int64)
    # From a word's last byte on: its space and the next word.
    gaps, sizes = words.starts[1:-1] - 1, np.diff(words.starts[1:])
    for length in range(2, LONGEST_RUN + 1):
        crc = extended(crc[:-1], words.data, gaps[length - 2:], sizes[length - 2:])
        whole = text[length - 1:] == text[:len(text) - length + 1]
        yield text[length - 1:][whole], (crc[whole] % buckets).astype(np.int64)


def bucket_counts(texts: DataFrame, text: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """Features per bucket over all rows. Every task sends one row per bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in slices(batch.column(0)):
                for _, bucket in features(split(part), buckets):
                    n += np.bincount(bucket, minlength=buckets)
        used = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(n[used])], names=["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for row in texts.select(text).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row["bucket"]] = row["n"]
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log of target over corpus frequency per bucket, each count one higher."""
    all_corpus, all_target, n = int(corpus.sum()), int(target.sum()), len(corpus)
    return np.array([math.floor(1000 * math.log((t + 1) * (all_corpus + n) / ((s + 1) * (all_target + n))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def weighted(docs: DataFrame, target: DataFrame, text: str = "text", target_text: str = "text", into: str = "importance") -> DataFrame:
    """``docs`` with a struct ``into`` (replaced if it exists): ``n_words``, ``n_features`` and
    ``weight``, the sum of gains over the whole text's features. Null and empty texts have no
    features and weight 0. With an empty target rare features weigh most."""
    gain = gains(bucket_counts(docs, text), bucket_counts(target, target_text))

    @F.arrow_udf("struct<n_words: bigint, n_features: bigint, weight: bigint>")
    def weigh(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            n_words, weights = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for part in slices(texts):
                words = split(part)
                total = np.zeros(len(part))
                for at, bucket in features(words, len(gain)):
                    total += np.bincount(at, gain[bucket], len(part))
                n_words.append(words.counts.astype(np.int64))
                weights.append(total.astype(np.int64))
            n = np.concatenate(n_words)
            runs = sum(np.maximum(n - i, 0) for i in range(LONGEST_RUN))
            yield pa.StructArray.from_arrays([pa.array(n), pa.array(runs), pa.array(np.concatenate(weights))], ["n_words", "n_features", "weight"])

    return docs.withColumn(into, weigh(text))


def with_draw(rows: DataFrame, key: str = "doc_id", percent: int = 5, least_words: int = 20, seed: int = 42,
              importance: str = "importance", into: str = "draw") -> DataFrame:
    """Rows of ``weighted`` with a struct ``into`` (replaced if it exists): ``score``, the weight
    plus noise that depends on ``seed`` and key only, and ``rank``.

    Of the rows with at least ``least_words`` words, ``percent`` in a hundred are drawn,
    rounded down: those with the highest scores, ties going to the smaller key. ``rank``
    counts them from 1 and is null for all others. A null key has the noise of an empty
    one. Repeated rows are drawn one by one. All columns are sorted and stored, so drop the
    texts first unless they are needed.
    """
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    score = F.col(f"{importance}.weight") + F.floor(-1000 * F.log(-F.log(uniform)))
    packed = rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns if c != into]).alias("row"), F.col(key).alias("key"),
                         (F.col(f"{importance}.n_words") >= least_words).alias("long_enough"), score.alias("score"))
    placed = with_position(packed, F.desc("long_enough"), F.desc("score"), F.asc_nulls_last("key"))
    drawn = placed.agg(F.floor(F.count_if("long_enough") * percent / 100)).scalar()
    rank = F.when(F.col("long_enough") & (F.col("position") <= drawn), F.col("position"))
    return placed.select("row.*", F.struct("score", rank.alias("rank")).alias(into))
