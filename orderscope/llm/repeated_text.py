"""Removing text that an earlier document already holds, byte for byte.

Every string of ``SPAN`` bytes that also starts in a document with a smaller key is
removed; overlapping ones merge. Each string is named by the smallest hash of the short
grams in it, so equal strings have equal names. Neighbours mostly share their name, and
a run of them is handled as one passage:

* names that only one document has are dropped by a filter;
* of equal passages, all but those of the first document go as a whole;
* where a name has different passages, what is left of them is compared string by string.

Copies within one batch of documents are settled before anything is shuffled, so a passage
that a third of all documents share is one row per batch.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderscope.llm.shared import SLICE_ROWS

#: Bytes of the shortest passage that is removed, and of the grams that name it.
SPAN, GRAM = 50, 24
#: Names fall into parts, and each part has an equal share of the bits of two filters (16 MB
#: each). More names than these can tell apart let more passages through to the exact steps.
PARTS, FILTER_BITS = 4096, 1 << 27
#: Passage bytes whose strings are compared at a time; each takes about 50 bytes of memory.
#: Passages of one name stay together.
COMPARED_BYTES = 1 << 20
_STEP = np.array([0x9E3779B97F4A7C15 | 5, 0xC2B2AE3D27D4EB4D], np.uint64)


@lru_cache(maxsize=8)
def _powers(which: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The first 2^bits powers of a step and of its inverse, modulo 2^64."""
    step = int(_STEP[which])
    return tuple(np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full((1 << bits) - 1, s, np.uint64)]))
                 for s in (step, pow(step, -1, 1 << 64)))


@lru_cache(maxsize=2)
def _letters(which: int) -> np.ndarray:
    return np.random.Generator(np.random.PCG64(which)).integers(0, 2**64, 256, np.uint64)


def hashes(data: np.ndarray, start: np.ndarray | slice, end: np.ndarray | slice, which: int = 0) -> np.ndarray:
    """A hash of the bytes from each ``start`` to its ``end``."""
    powers, inverses = _powers(which, max(16, int(len(data)).bit_length()))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_letters(which)[data] * powers[:len(data)], dtype=np.uint64)])
    h = (sums[end] - sums[start]) * inverses[start]
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def rolling(data: np.ndarray, size: int, which: int = 0) -> np.ndarray:
    """A hash of the ``size`` bytes from each position on."""
    if len(data) < size:
        return np.array([], np.uint64)
    return hashes(data, slice(0, len(data) - size + 1), slice(size, len(data) + 1), which)


def names(data: np.ndarray) -> np.ndarray:
    """For every string of ``SPAN`` bytes, the smallest hash of the grams in it."""
    least, width, grams = rolling(data, GRAM), 1, SPAN - GRAM + 1
    while width < grams:
        step = min(width, grams - width)
        least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
        width += step
    return least


def passages(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """The runs of neighbouring strings with one name in a batch of documents (id, text): the
    ``row`` of the document, the bytes ``start``..``end``, the name's ``part`` and its 32-bit
    ``name`` there, and a hash of the bytes, ``whole``."""
    found = [(np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2]
    for i, text in enumerate(batch.column(1)):
        data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
        if len(data) < SPAN:
            continue
        name = names(data)
        start = np.flatnonzero(np.diff(name, prepend=~name[:1]))
        end = np.append(start[1:], len(name)) + SPAN - 1
        found.append((np.full(len(start), i), start, end, name[start], hashes(data, start, end, 1)))
    row, start, end, name, whole = map(np.concatenate, zip(*found))
    return row, start, end, (name % np.uint64(PARTS)).astype(np.int32), (name // np.uint64(PARTS)).astype(np.uint32), whole


def _chosen(batch: pa.RecordBatch, choose: Callable[..., tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    """What ``choose`` keeps of the columns of ``passages``. Documents go through in small
    slices, so the passages of a whole batch are never held at once."""
    found = []
    for i in range(0, max(batch.num_rows, 1), SLICE_ROWS):
        row, *columns = passages(batch.slice(i, SLICE_ROWS))
        found.append(choose(row + i, *columns))
    return tuple(map(np.concatenate, zip(*found)))


def _bits(parts: np.ndarray, names: np.ndarray) -> np.ndarray:
    return parts.astype(np.int64) * (FILTER_BITS // PARTS) + names % (FILTER_BITS // PARTS)


def _packed_names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per part, the names in a batch, each with 32 bits of its passage's hash. What several
    documents have comes twice."""
    for batch in batches:
        row, part, packed = _chosen(batch, lambda row, start, end, part, name, whole: (
            row.astype(np.int32), part, name.astype(np.uint64) << np.uint64(32) | whole >> np.uint64(32)))
        order = np.lexsort((packed, part))  # equal ones stay in the order of rows
        row, part, packed = row[order], part[order], packed[order]
        new = np.ones(len(row), bool)
        new[1:] = (packed[1:] != packed[:-1]) | (part[1:] != part[:-1])
        group = np.cumsum(new) - 1
        # The first row of each passage, and its last if that is another document's.
        keep = new | (np.append(new[1:], True) & (row != row[new][group]))
        part, packed = part[keep], packed[keep]
        found, at = np.unique(part, return_index=True)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array([x.tobytes() for x in np.split(packed, at[1:])][:len(found)], pa.binary())], names=["part", "names"])


def _repeated_names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per part, the filter bits of names that come more than once, and of those among them
    with different passages."""
    held = defaultdict(list)
    for batch in batches:
        for part, packed in zip(*(c.to_pylist() for c in batch.columns)):
            held[part].append(packed)
    for part, packed in held.items():
        both = np.sort(np.frombuffer(b"".join(packed), np.uint64))
        again = both[1:] >> np.uint64(32) == both[:-1] >> np.uint64(32)
        filters = []
        for chosen in (again, again & (both[1:] != both[:-1])):
            bits = np.zeros(FILTER_BITS // PARTS, bool)
            bits[(both[1:][chosen] >> np.uint64(32)) % np.uint64(len(bits))] = True
            filters.append(pa.array([np.packbits(bits).tobytes()]))
        yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), *filters], names=["part", "repeated", "several"])


def _filters(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    found = docs.mapInArrow(_packed_names, "part int, names binary").repartition("part") \
        .mapInArrow(_repeated_names, "part int, repeated binary, several binary").toArrow()
    out = np.zeros((2, PARTS, FILTER_BITS // PARTS // 8), np.uint8)
    for i, kind in enumerate(("repeated", "several")):
        for part, bits in zip(found["part"].to_pylist(), found[kind]):
            out[i, part] = np.frombuffer(bits.as_py(), np.uint8)
    return out[0].ravel(), out[1].ravel()


def _later(ids: np.ndarray, *same: np.ndarray) -> np.ndarray:
    """Whether a smaller id has the same values."""
    order = np.lexsort((ids, *same))
    new = np.ones(len(ids), bool)
    new[1:] = np.any([x[order][1:] != x[order][:-1] for x in same], axis=0)
    out = np.zeros(len(ids), bool)
    out[order] = ids[order] > ids[order][new][np.cumsum(new) - 1]
    return out


#: Passages; hashes are 0 where nothing is left to compare.
_PASSAGES = "name int, id long, start int, end int, bytes binary, gone boolean"


def _table(batches: Iterator[pa.RecordBatch]) -> pa.Table | None:
    batches = list(batches)
    return pa.Table.from_batches(batches).combine_chunks() if batches else None


def _without_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Marks passages that an earlier document has, too, as gone. Of the rest, only those
    with bytes can still hold strings of an earlier document."""
    table = _table(batches)
    if table is not None:
        found = table["gone"].to_numpy() | _later(*(table[c].to_numpy() for c in ("id", "whole", "name")))
        gone = pa.array(found)
        rest = table.drop_columns(["whole", "name", "bytes", "gone"]).add_column(0, "name", pa.array(np.where(found, 0, table["name"].to_numpy()).astype(np.int32))) \
            .append_column("bytes", pc.if_else(gone, pa.scalar(None, pa.binary()), table["bytes"])).append_column("gone", gone)
        yield from rest.filter(pc.or_(gone, pc.is_valid(rest["bytes"]))).to_batches()


def _repeated_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The byte ranges that are gone, and those of strings that another passage of the same
    name and an earlier document holds."""
    table = _table(batches)
    if table is None:
        return
    ranges = table.select(["id", "start", "end"])
    yield from ranges.filter(table["gone"]).to_batches()
    rest = table.filter(pc.invert(table["gone"])).sort_by("name").combine_chunks()
    name, size = rest["name"].to_numpy(), rest["end"].to_numpy().astype(np.int64) - rest["start"].to_numpy()
    new = np.flatnonzero(np.append(True, name[1:] != name[:-1])[:len(name)])
    cuts = new[np.diff((np.cumsum(size) - size)[new] // COMPARED_BYTES, prepend=-1) > 0].tolist()
    for first, end in zip(cuts, [*cuts[1:], len(name)]):
        yield _shared_strings(rest.slice(first, end - first))


def _shared_strings(rest: pa.Table) -> pa.RecordBatch:
    """The byte ranges of strings in passages that another one of the same name and an
    earlier document holds."""
    size = (rest["end"].to_numpy() - rest["start"].to_numpy()).astype(np.int64)
    data = np.frombuffer(b"".join(rest["bytes"].to_pylist()), np.uint8)
    row = np.repeat(np.arange(len(size)), size - SPAN + 1)
    inside = np.arange(len(row)) - np.repeat(np.cumsum(size - SPAN + 1) - (size - SPAN + 1), size - SPAN + 1)
    string = rolling(data, SPAN)[(np.cumsum(size) - size)[row] + inside]
    ids, start = rest["id"].to_numpy()[row], rest["start"].to_numpy()[row] + inside
    at = np.flatnonzero(_later(ids, string, rest["name"].to_numpy()[row]))
    # Neighbouring strings of one passage are one range.
    edge = np.flatnonzero((np.diff(at) > 1) | (np.diff(row[at]) > 0))
    first, last = (at[[0, *(edge + 1)]], at[[*edge, -1]]) if len(at) else (at, at)
    return pa.RecordBatch.from_arrays([pa.array(ids[first]), pa.array(start[first].astype(np.int32)), pa.array((start[last] + SPAN).astype(np.int32))],
                                      names=["id", "start", "end"])


def repeated_spans(docs: DataFrame) -> DataFrame:
    """For documents ``id``, ``text``: ``id`` and ``spans``, the byte ranges of strings that
    an earlier document also has. Ranges may overlap."""
    shared = docs.sparkSession.sparkContext.broadcast(_filters(docs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeated, several = shared.value

        def seen_again(row, start, end, part, name, whole):
            bit = _bits(part, name)
            at = np.flatnonzero(repeated[bit >> 3] >> (7 - (bit & 7)).astype(np.uint8) & 1)
            return tuple(x[at] for x in (row, start, end, name, whole, bit))

        for batch in batches:
            row, start, end, name, whole, bit = _chosen(batch, seen_again)
            ids = batch.column(0).to_numpy()[row]
            gone = _later(ids, whole, name)
            open_ = (several[bit >> 3] >> (7 - (bit & 7)).astype(np.uint8) & 1).astype(bool) & ~gone
            texts, last, data = [None] * len(row), -1, b""
            for i in np.flatnonzero(open_).tolist():
                if row[i] != last:
                    last, data = row[i], batch.column(1)[int(row[i])].as_py().encode()
                texts[i] = data[start[i]:end[i]]
            # Neighbours that are gone are one range.
            first, last = np.ones((2, len(row)), bool)
            first[1:] = ~(gone[1:] & gone[:-1] & (row[1:] == row[:-1]) & (start[1:] <= end[:-1]))
            last[:-1] = first[1:]
            yield pa.RecordBatch.from_arrays([
                pa.array(np.where(gone, 0, whole.view(np.int64))[first]), pa.array(np.where(gone, 0, name.view(np.int32))[first]), pa.array(ids[first]),
                pa.array(start[first].astype(np.int32)), pa.array(end[last].astype(np.int32)), pa.array(texts, pa.binary()).filter(pa.array(first)),
                pa.array(gone[first])], names=["whole", "name", "id", "start", "end", "bytes", "gone"])

    # What is gone already needs no company, so it is dealt out by document.
    key = lambda c: F.when(F.col("gone"), F.xxhash64("id")).otherwise(F.col(c))
    first = docs.mapInArrow(run, f"whole long, {_PASSAGES}").repartition(key("whole")).mapInArrow(_without_copies, _PASSAGES)
    return first.repartition(key("name")).mapInArrow(_repeated_strings, "id long, start int, end int") \
        .groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def whole_characters(row: dict) -> str | None:
    """What is left of ``text`` without the byte ranges ``removed`` and without the other
    bytes of characters that a range cuts."""
    if not row["removed"]:
        return row["text"]
    data = row["text"].encode()
    starts, ends = [0, *(r["end"] for r in row["removed"])], [*(r["start"] for r in row["removed"]), len(data)]
    return "".join(data[a:b].decode(errors="ignore") for a, b in zip(starts, ends))


def without_repeats(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` with ``kept``, the remaining bytes of each UTF-8 text, and ``removed``, the
    removed byte ranges in order.

    Null texts count as empty; texts shorter than ``SPAN`` bytes stay. Keys are whole
    numbers and tell documents apart: rows that repeat a key should have one text. Rows
    with a null key stay whole. Columns named kept or removed are replaced.
    """
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).where("id is not null")
    spans = repeated_spans(rows).toDF("_id", "_spans")
    joined = docs.drop("kept", "removed").join(spans, F.col(key) == F.col("_id"), "left").drop("_id")
    columns = [c for c in joined.columns if c != "_spans"]
    schema = StructType([*joined.select(*columns).schema,
                         *StructType.fromDDL("kept binary, removed array<struct<start:long,end:long>>")])
    ranges = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, SLICE_ROWS):
                part, kept, removed = batch.slice(i, SLICE_ROWS), [], []
                for value, spans in zip(part.column(text).to_pylist(), part.column("_spans")):
                    data, found = (value or "").encode(), []
                    if spans.is_valid:
                        start, end = (spans.values.field(c).to_numpy() for c in ("start", "end"))
                        order = np.argsort(start)
                        start, end = start[order], np.maximum.accumulate(end[order])
                        edge = np.flatnonzero(start[1:] > end[:-1])
                        found = list(zip(start[[0, *(edge + 1)]].tolist(), end[[*edge, -1]].tolist()))
                    ends = [0, *(e for _, e in found)]
                    kept.append(b"".join(data[a:b] for a, b in zip(ends, [*(s for s, _ in found), len(data)])))
                    removed.append([{"start": a, "end": b} for a, b in found])
                yield pa.RecordBatch.from_arrays([*[part.column(c) for c in columns], pa.array(kept, pa.binary()), pa.array(removed, ranges)],
                                                 names=schema.names)

    return joined.select(*columns, "_spans").mapInArrow(cut, schema)
