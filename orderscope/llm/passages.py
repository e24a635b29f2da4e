"""Passages that nearly repeat a passage of an earlier document.

A passage is ``WIDTH`` consecutive runs of five words; two passages are near duplicates if
the Jaccard similarity of their runs is at least ``SIMILARITY``. A text of n runs has about
n passages, but under one hash function most neighbours share their smallest hash. The
Cartesian tree of the hashes groups them: each node is the minimum of every passage
inside its subtree, so ``2 n / WIDTH`` nodes, the compact windows, stand for all passages.

* Passages with too many runs that no other document has cannot have a near duplicate. They
  are left out first, so new text costs little.
* Passages that an earlier document has word for word are found by their windows under one
  hash function. Only the first of equal passages goes on.
* Windows of different documents meet on equal minima. Each stands for an interval of
  passages on both sides; where the intervals of enough hash functions overlap, the passages
  are compared run by run. All windows meet the first document that has their minimum; those
  with words that are not yet known to repeat then meet every other earlier document.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderscope.llm.shared import SLICE_ROWS, stored

RUN, WIDTH, SIMILARITY = 5, 46, 0.75
#: Hash functions, and how many must agree before passages are compared. Two passages of
#: similarity 0.75 agree in fewer with a chance of 3%, and neighbours give further chances.
HASHES, AGREE = 8, 4
#: Where the hashes agree over a longer stretch, a passage is compared at every so many words.
STRIDE = 4
#: Runs fall into parts, and each part has an equal share of the bits of two filters (16 MB
#: each). More runs than these can tell apart let more passages through to the exact steps.
PARTS, FILTER_BITS = 4096, 1 << 27
#: Runs of a passage that its near duplicates may lack: at most OWN if no run comes twice in
#: either passage, and never more than MOST_OWN.
OWN, MOST_OWN = WIDTH - int(np.ceil(2 * WIDTH * SIMILARITY / (1 + SIMILARITY))), int(WIDTH * (1 - SIMILARITY))
_SALTS = np.random.Generator(np.random.PCG64(5)).integers(0, 2**64, (HASHES, 1), np.uint64) | np.uint64(1)
_ODD = 0x9E3779B97F4A7C15


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(_ODD)
    return x ^ (x >> np.uint64(29))


def runs(text: str | None) -> np.ndarray:
    """A hash of the ``RUN`` words from each position on. A-Z count as a-z; words are
    separated by ASCII white space."""
    parts = (text or "").encode(errors="replace").lower().split()
    words = np.fromiter(map(xxhash.xxh3_64_intdigest, parts), np.uint64, len(parts))
    n = len(words) - RUN + 1
    out = np.zeros(max(n, 0), np.uint64)
    for i in range(RUN if n > 0 else 0):
        out = _mixed(out + words[i:i + n])
    return out


def compact_windows(values: np.ndarray, width: int = WIDTH) -> tuple[np.ndarray, ...]:
    """For each row of ``values``: ``row``, ``at``, ``first`` and ``last`` of every position that is
    the leftmost minimum of a passage; it is that of all passages within first..last."""
    n = values.shape[1]
    if n < width:
        return (np.zeros(0, np.int64),) * 4
    # least[k][:, i] is the minimum of the 2^k values from i on.
    least = [values]
    while 2 << (len(least) - 1) <= n:
        half, step = least[-1], 1 << (len(least) - 1)
        least.append(np.minimum(half[:, :-step], half[:, step:]))
    row, at = (x.ravel() for x in np.indices(values.shape))
    for level in (None, *range(len(least) - 1, -1, -1)):
        if level is None:  # only positions that are the minimum of some passage are followed
            k = width.bit_length() - 1
            low = np.minimum(least[k][:, :n - width + 1], least[k][:, width - (1 << k):n - (1 << k) + 1])
            padded = np.pad(low, ((0, 0), (width - 1, width - 1)))
            high = np.lib.stride_tricks.sliding_window_view(padded, width, axis=1).max(axis=2)
            keep = (high == values).ravel()
            row, at = row[keep], at[keep]
            own, first, last = values[row, at], at.copy(), at.copy()
            continue
        step = 1 << level
        start = first - step
        wider = (start >= 0) & (least[level][row, np.maximum(start, 0)] > own)
        first = np.where(wider, start, first)
        fits = last + step < n
        wider = fits & (least[level][row, np.where(fits, last + 1, 0)] >= own)
        last = np.where(wider, last + step, last)
    keep = last - first + 1 >= width
    return row[keep], at[keep], first[keep], last[keep]


def _sums(flags: np.ndarray) -> np.ndarray:
    """How many flags are set in each passage."""
    total = np.concatenate([[0], np.cumsum(flags)])
    return total[WIDTH:] - total[:-WIDTH]


def _comes_again(values: np.ndarray) -> np.ndarray:
    """Whether the same run came less than a passage before."""
    order, out = np.argsort(values, kind="stable"), np.zeros(len(values), bool)
    out[order[1:]] = (values[order[1:]] == values[order[:-1]]) & (np.diff(order) < WIDTH)
    return out


def _names(text: str | None) -> np.ndarray:
    """The distinct runs of a text as 44-bit names; the lowest bit tells whether a passage
    around it has some run twice."""
    values = runs(text)
    if len(values) < WIDTH:
        return values[:0]
    twice = np.concatenate([[0], np.cumsum(_comes_again(values))])
    at = np.arange(len(values))
    near = twice[np.minimum(at + WIDTH, len(values))] > twice[np.maximum(at - WIDTH + 1, 0)]
    named = np.unique(values >> np.uint64(21) << np.uint64(1) | near)
    return named[np.append(named[1:] >> np.uint64(1) != named[:-1] >> np.uint64(1), True)]


def _packed_names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per part, the names in some documents. What several documents have comes twice."""
    for batch in batches:
        for i in range(0, batch.num_rows, 4 * SLICE_ROWS):
            named = np.sort(np.concatenate([np.zeros(0, np.uint64), *map(_names, batch.column(1).slice(i, 4 * SLICE_ROWS).to_pylist())]))
            name, keep = named >> np.uint64(1), np.ones(len(named), bool)
            # The first and the last of equal names: the last has the flag if any has it.
            keep[1:-1] = (name[1:-1] != name[:-2]) | (name[1:-1] != name[2:])
            named = named[keep]
            part, at = np.unique((named >> np.uint64(32)).astype(np.int32), return_index=True)
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array([x.tobytes() for x in np.split(named.astype(np.uint32), at[1:])][:len(part)], pa.binary())],
                                             names=["part", "names"])


def _repeated_names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per part, the filter bits of runs that several documents have, and of those among them
    in passages that have some run twice."""
    held = defaultdict(list)
    for batch in batches:
        for part, packed in zip(*(c.to_pylist() for c in batch.columns)):
            held[part].append(packed)
    for part, packed in held.items():
        named = np.sort(np.frombuffer(b"".join(packed), np.uint32))
        again = named[1:][named[1:] >> 1 == named[:-1] >> 1]
        filters = []
        for chosen in (again, again[again & 1 == 1]):
            bits = np.zeros(FILTER_BITS // PARTS, bool)
            bits[(chosen >> 1) % len(bits)] = True
            filters.append(pa.array([np.packbits(bits).tobytes()]))
        yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), *filters], names=["part", "repeated", "twice"])


def _filters(docs: DataFrame) -> np.ndarray:
    found = docs.mapInArrow(_packed_names, "part int, names binary").repartition("part") \
        .mapInArrow(_repeated_names, "part int, repeated binary, twice binary").toArrow()
    out = np.zeros((2, PARTS, FILTER_BITS // PARTS // 8), np.uint8)
    for i, kind in enumerate(("repeated", "twice")):
        for part, bits in zip(found["part"].to_pylist(), found[kind]):
            out[i, part] = np.frombuffer(bits.as_py(), np.uint8)
    return out.reshape(2, -1)


def can_repeat(values: np.ndarray, filters: np.ndarray) -> np.ndarray:
    """Whether each passage has enough runs of other documents for a near duplicate there."""
    if len(values) < WIDTH:
        return np.zeros(0, bool)
    size = FILTER_BITS // PARTS
    bit = (values >> np.uint64(52)).astype(np.int64) * size + (values >> np.uint64(21)).astype(np.int64) % size
    repeated, twice = ((f[bit >> 3] >> (7 - (bit & 7)).astype(np.uint8) & 1).astype(bool) for f in filters)
    own = _sums(~repeated & ~_comes_again(values))
    return (_sums(repeated) > 0) & ((own <= OWN) | (own <= MOST_OWN) & (_sums(twice) >= WIDTH - MOST_OWN))


def _windows(values: np.ndarray, chosen: np.ndarray, salts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Minimum, hash function and the interval ``lo``..``hi`` of starts of the chosen passages that have it.
    Neighbours with equal minima, as in text that repeats one phrase, are one window."""
    edges, found = np.flatnonzero(np.diff(np.concatenate([[0], chosen.astype(np.int8), [0]]))), []
    for start, end in zip(edges[::2], edges[1::2]):
        hashes = _mixed(values[start:end + WIDTH - 1] * salts)
        row, at, first, last = compact_windows(hashes)
        found.append((hashes[row, at] ^ salts[row, 0], row, np.maximum(first, at - WIDTH + 1) + start, np.minimum(at, last - WIDTH + 1) + start))
    least, row, lo, hi = map(np.concatenate, zip(*found))
    order = np.lexsort((lo, row))
    least, row, lo, hi = (x[order] for x in (least, row, lo, hi))
    first = np.ones(len(row), bool)
    first[1:] = (least[1:] != least[:-1]) | (row[1:] != row[:-1]) | (lo[1:] != hi[:-1] + 1)
    return least[first], row[first], lo[first], hi[np.append(first[1:], True)]


def _contents(values: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
    """A hash of all runs in the passages that start in ``lo``..``hi``."""
    power, inverse = (np.multiply.accumulate(np.full(len(values), x, np.uint64)) for x in (_ODD, pow(_ODD, -1, 1 << 64)))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * power, dtype=np.uint64)])
    return _mixed((sums[hi + WIDTH] - sums[lo]) * inverse[lo])


def agreeing(hashes: np.ndarray, boxes: np.ndarray) -> np.ndarray:
    """The intervals of passage starts on both sides where boxes (``lo``, ``hi``, ``other_lo``,
    ``other_hi``) of at least ``AGREE`` hash functions overlap."""
    order = np.argsort(boxes[:, 0], kind="stable")
    hashes, boxes = hashes[order], boxes[order]
    # A box that begins an overlap gives its start; the other side's start is the largest lower edge that still fits.
    seen, x = np.int64(1) << hashes.astype(np.int64), boxes[:, 0]
    right, y, top = (boxes[:, i].copy() for i in (1, 2, 3))
    longest = (boxes[:, 1] - x).max(initial=0)
    for back in range(1, len(boxes)):
        near = x[back:] - x[:-back] <= longest
        if not near.any():
            break
        a, b = boxes[:-back], slice(back, None)
        meet = near & (a[:, 1] >= x[b]) & (a[:, 2] <= top[b]) & (a[:, 3] >= y[b])
        seen[b] |= np.where(meet, np.int64(1) << hashes[:-back].astype(np.int64), 0)
        right[b] = np.where(meet, np.minimum(right[b], a[:, 1]), right[b])
        y[b] = np.where(meet, np.maximum(y[b], a[:, 2]), y[b])
        top[b] = np.where(meet, np.minimum(top[b], a[:, 3]), top[b])
    enough = np.bitwise_count(seen) >= AGREE
    return np.unique(np.stack([x, right, y, top], 1)[enough], axis=0)


def _similar(a: np.ndarray, b: np.ndarray) -> bool:
    if np.array_equal(a, b):
        return True
    a, b = np.unique(a), np.unique(b)
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both >= SIMILARITY * (len(a) + len(b) - both)


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per pair of documents (``later``, ``id``), the ``places`` where passages may be similar, and the later
    one's ``runs`` there, from position ``start`` on."""
    for batch in batches:
        for later, text, pairs in zip(*(batch.column(c) for c in ("id", "text", "pairs"))):
            values, rows = runs(text.as_py()).astype(np.uint32), []
            for pair in pairs:
                boxes = pair["boxes"].values
                columns = [boxes.field(c).to_numpy() for c in ("hash", "lo", "hi", "other_lo", "other_hi")]
                found = agreeing(columns[0], np.stack(columns[1:], 1).astype(np.int64))
                if len(found):
                    start = int(found[:, 0].min())
                    rows.append({"id": pair["other"].as_py(), "later": later.as_py(), "start": start, "places": found.astype(np.int32).tobytes(),
                                 "runs": values[start:found[:, 1].max() + WIDTH].tobytes()})
            if rows:
                yield pa.RecordBatch.from_pylist(rows, _PLACES)


_PLACES = pa.schema([("id", pa.int64()), ("later", pa.int64()), ("start", pa.int32()), ("places", pa.binary()), ("runs", pa.binary())])


def similar_starts(own: np.ndarray, other: np.ndarray, places: np.ndarray) -> list[int]:
    """Starts of passages in ``own`` that are similar to one in ``other``. Each place (first and last start
    on both sides) is laid side by side as most of its common runs are."""
    found, tried = set(), set()
    for x, right, y, top in np.unique(places, axis=0).tolist():
        starts = [k for k in {x, *range(x + -x % STRIDE, right, STRIDE), right} if k not in found]
        _, at, other_at = np.intersect1d(own[x:right + WIDTH], other[y:top + WIDTH], return_indices=True) if starts else ([],) * 3
        if len(at):
            shifts, n = np.unique(other_at - at, return_counts=True)
            shift = int(shifts[n.argmax()]) + y - x
            for pair in {(k, min(max(k + shift, y), top)) for k in starts} - tried:
                tried.add(pair)
                if _similar(own[pair[0]:pair[0] + WIDTH], other[pair[1]:pair[1] + WIDTH]):
                    found.add(pair[0])
    return sorted(found)


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word ranges of verified passages."""
    for batch in batches:
        for other, text, later, start, places, own in zip(*(batch.column(c).to_pylist() for c in ("id", "text", "later", "start", "places", "runs"))):
            boxes = np.frombuffer(places, np.int32).reshape(-1, 4) - np.array([start, start, 0, 0], np.int32)
            x = np.array(similar_starts(np.frombuffer(own, np.uint32), runs(text).astype(np.uint32), boxes), np.int32) + np.int32(start)
            if len(x):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(x), later)), pa.array(np.full(len(x), other)), pa.array(x), pa.array(x + np.int32(WIDTH + RUN - 1))],
                                                 names=["id", "other", "start", "end"])


def _similar_passages(met: DataFrame, texts: DataFrame) -> DataFrame:
    """Verified ``id``, ``other``, ``start``, ``end`` for windows that meet: ``id``, ``other`` and a ``box``."""
    # Comparing takes long for few bytes, so tasks must not be joined by their size.
    tasks = int(met.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = met.groupBy("id", "other").agg(F.collect_set("box").alias("boxes")).where(F.size(F.array_distinct("boxes.hash")) >= AGREE) \
        .repartition(tasks, "id").groupBy("id").agg(F.collect_list(F.struct("other", "boxes")).alias("pairs"))
    return texts.join(pairs, "id").mapInArrow(_compared, "id long, later long, start int, places binary, runs binary") \
        .repartition(tasks, "id").join(texts, "id").mapInArrow(_verified, "id long, other long, start int, end int")


def _merged(spans: DataFrame) -> DataFrame:
    """``id`` and its word ranges ``covered``, in order and without overlaps."""
    last = lambda a: F.element_at(a, -1)
    joined = lambda a, s: F.concat(F.slice(a, 1, F.size(a) - 1), F.array(F.struct(last(a)["start"].alias("start"), F.greatest(last(a)["end"], s["end"]).alias("end"))))
    return spans.groupBy("id").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("s")).select("id", F.aggregate(
        "s", F.slice("s", 1, 1), lambda a, s: F.when(s["start"] <= last(a)["end"], joined(a, s)).otherwise(F.concat(a, F.array(s)))).alias("covered"))


def near_passages(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``id``, ``other`` (an earlier document) and ``start``, ``end``, the word range of passages in ``id``
    that repeat or nearly repeat one of ``other``. Ranges may overlap.

    Every word of such a passage is in some range, whichever earlier document holds the other
    passage; where several do, not all of them are named. Words are separated by white space and
    compared without the case of A-Z. Null, empty and short texts have no passages; rows with a
    null key are left out, and repeated keys should have one text.
    """
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).where("id is not null")
    shared = docs.sparkSession.sparkContext.broadcast(_filters(rows))

    def first_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("least", pa.int64()), ("whole", pa.int64()), ("lo", pa.int32()), ("hi", pa.int32())]))
        for batch in batches:
            at, found = [], []
            for i, value in enumerate(batch.column(1)):
                values = runs(value.as_py())
                chosen = can_repeat(values, shared.value)
                if chosen.any():
                    least, _, lo, hi = _windows(values, chosen, _SALTS[:1])
                    at.append(i)
                    found.append(pa.StructArray.from_arrays([pa.array(least.view(np.int64)), pa.array(_contents(values, lo, hi).view(np.int64)),
                                                             pa.array(lo.astype(np.int32)), pa.array(hi.astype(np.int32))], fields=list(kind.value_type)))
            if at:
                windows = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, found)]), pa.int32()), pa.concat_arrays(found))
                yield pa.RecordBatch.from_arrays([*batch.take(pa.array(at)).columns, windows], names=["id", "text", "windows"])

    def open_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, value, copied in zip(*(c.to_pylist() for c in batch.columns)):
                values = runs(value)
                chosen = can_repeat(values, shared.value)
                for r in copied or []:
                    chosen[r["lo"]:r["hi"] + 1] = False
                if chosen.any():
                    least, row, lo, hi = _windows(values, chosen, _SALTS)
                    new = np.zeros(len(row), bool)  # equal windows of one document are compared with others once
                    new[np.unique(_contents(values, lo, hi) ^ least, return_index=True)[1]] = True
                    yield pa.RecordBatch.from_arrays([pa.array(least.view(np.int64)), pa.array(np.full(len(row), key)), pa.array(row.astype(np.int8)),
                                                      pa.array(lo.astype(np.int32)), pa.array(hi.astype(np.int32)), pa.array(new)],
                                                     names=["least", "id", "hash", "lo", "hi", "new"])

    kept = stored(rows.mapInArrow(first_windows, "id long, text string, windows array<struct<least:long,whole:long,lo:int,hi:int>>"))
    texts, windows = kept.select("id", "text").dropDuplicates(["id"]), kept.select("id", F.inline("windows"))
    first = windows.groupBy("least", "whole").agg(F.min("id").alias("other"), F.max("id").alias("latest")).where("other < latest").drop("latest")
    copied = stored(windows.join(first, ["least", "whole"]).where("other < id").select("id", "other", "lo", "hi"))
    rest = texts.join(copied.groupBy("id").agg(F.collect_list(F.struct("lo", "hi")).alias("copied")), "id", "left").select("id", "text", "copied") \
        .mapInArrow(open_windows, "least long, id long, hash byte, lo int, hi int, new boolean")
    rest = stored(rest)
    hubs = rest.groupBy("least").agg(F.min(F.struct("id", "lo", "hi")).alias("f"), F.max("id").alias("latest")).where("f.id < latest").select("least", "f")
    box = F.struct("hash", "lo", "hi", F.col("f.lo").alias("other_lo"), F.col("f.hi").alias("other_hi")).alias("box")
    met = rest.join(hubs, "least").where("f.id < id").select("id", F.col("f.id").alias("other"), box)
    found = stored(_similar_passages(met, texts).union(copied.select("id", "other", F.col("lo").alias("start"), (F.col("hi") + WIDTH + RUN - 1).alias("end"))))
    # A window all of whose words are known to repeat has nothing to add.
    covered = F.exists("covered", lambda r: (r["start"] <= F.col("lo")) & (r["end"] >= F.col("hi") + WIDTH + RUN - 1))
    seeking = rest.join(hubs.select("least"), "least").join(_merged(found), "id", "left").where(~F.coalesce(covered, F.lit(False))).drop("covered")
    holders = rest.where("new").select("least", F.struct("id", "lo", "hi").alias("f"))
    others = seeking.join(holders, "least").where("f.id < id").select("id", F.col("f.id").alias("other"), box)
    return found.union(_similar_passages(others, texts))


def with_near_passages(docs: DataFrame, text: str = "text", key: str = "doc_id", into: str = "passages") -> DataFrame:
    """``docs`` with a struct ``into`` (replaced if it exists): ``others``, earlier documents that between them
    hold the near passages, in order, and ``n_words``, how many words lie in such passages."""
    spans = stored(near_passages(docs, text, key))
    found = spans.groupBy("id").agg(F.sort_array(F.collect_set("other")).alias("others")).join(_merged(spans), "id")
    n_words = F.aggregate("covered", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    none = F.struct(F.array().cast("array<long>").alias("others"), F.lit(0).cast("long").alias("n_words"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != into]).alias("row"), F.col(key).cast("long").alias("id"))
    return rows.join(found.select("id", F.struct("others", n_words.alias("n_words")).alias("p")), "id", "left") \
        .select("row.*", F.coalesce("p", none).alias(into))
