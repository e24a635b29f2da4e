"""Near-duplicate documents by an exact join on shingle sets.

Two documents are linked when the Jaccard similarity of their sets of word
shingles reaches the threshold. Shingles have one global order: common ones last,
then by hash. Two similar sets must share a shingle among the first few of both,
so only documents that meet there are compared.

Documents with the same set are one class from the start. While classes meet far more often than they have shingles, each is compared with one other
that many of its shingles name; such turns join families of copies without comparing all
their pairs, and end when they join little more.
Then members still in different components are compared with each other, which leaves no
link out. A class's partners are compared in a prefix tree: sets are walked in order, what
a set shares with the one before is not counted again, and a branch ends when its remaining
shingles cannot reach the threshold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderscope.llm.shared import SLICE_ROWS, stored

#: Words per shingle, and the least similarity in percent.
WORDS, SIMILARITY = 5, 75
#: A shingle is common if at least this share of documents has it. The number of common
#: shingles is then at most the mean set size over this share.
COMMON = 0.002
#: Partners compared in one tree.
TREE_SETS = 256
#: Classes are compared in turns while they meet more often than this for each first shingle,
#: and as long as a turn leaves at most this share of the meetings.
MEETINGS, LEFT = 16, 0.9
#: Up to this many ids (16 bytes each) are sent to all executors to pick documents.
SENT_IDS = 500_000
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def shingles(text: str | None, words: int = WORDS) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles. A-Z count as a-z; words are
    separated by ASCII white space. A shorter text is one shingle, one without words
    none."""
    parts = (text or "").encode(errors="replace").lower().split()
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, parts), np.uint64, len(parts))
    n = len(h) - words + 1
    if n < 1:
        return np.array([xxhash.xxh3_64_intdigest(h.tobytes())] if len(h) else [], np.uint64)
    out = h[:n].copy()
    for i in range(1, words):
        out = out * _ODD + h[i:i + n]
    return np.unique(_mixed(out))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list]]:
    for batch in batches:
        for i in range(0, batch.num_rows, SLICE_ROWS):
            yield tuple(c.to_pylist() for c in batch.slice(i, SLICE_ROWS).columns)


def _signature(grams: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(grams.tobytes()) - 2**63


def set_facts(docs: DataFrame) -> DataFrame:
    """Per document ``id``: ``n`` shingles and ``same``, a hash of the whole set. Further
    rows, without id, hold a ``gram`` that is common among one task's documents and in
    how many of them it is, ``n``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = (c.to_pylist() for c in batch.columns)
            sets = [shingles(t) for t in texts]
            found, n = np.unique(np.concatenate([*sets, np.array([], np.uint64)]), return_counts=True)
            often = n >= max(3, COMMON * len(sets))
            more = [None] * int(often.sum())
            yield pa.RecordBatch.from_arrays([
                pa.array(ids + more, pa.int64()), pa.array([*map(len, sets), *n[often].tolist()], pa.int64()),
                pa.array([*map(_signature, sets), *more], pa.int64()),
                pa.array([None] * len(sets) + found[often].view(np.int64).tolist(), pa.int64())], names=["id", "n", "same", "gram"])

    return docs.mapInArrow(run, "id long, n long, same long, gram long")


def common_shingles(facts: DataFrame, n_docs: int) -> np.ndarray:
    """Sorted hashes of common shingles. The order of shingles may be any, so one that no
    task found common costs time, not results."""
    often = facts.where("gram is not null").groupBy("gram").agg(F.sum("n").alias("n")) \
        .where(F.col("n") >= max(3, COMMON * n_docs)).select("gram").toArrow()["gram"]
    return np.sort(often.to_numpy().view(np.uint64))


def _ordered(grams: np.ndarray, common: np.ndarray) -> np.ndarray:
    """A set in the global order."""
    late = np.isin(grams, common, assume_unique=True)
    return np.concatenate([grams[~late], grams[late]])


def first_shingles(docs: DataFrame, common: np.ndarray) -> DataFrame:
    """Rows ``gram``, ``same``, ``n`` of the shingles among which a set must share one
    with every similar set."""
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in _slices(batches):
            sets = [s for s in map(shingles, texts) if len(s)]
            heads = [_ordered(s, shared.value)[:len(s) - -(-SIMILARITY * len(s) // 100) + 1] for s in sets]
            sizes = [len(h) for h in heads]
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate([*heads, np.array([], np.uint64)]).view(np.int64)),
                pa.array(np.repeat(np.array([_signature(s) for s in sets], np.int64), sizes)),
                pa.array(np.repeat(np.array([len(s) for s in sets], np.int64), sizes))], names=["gram", "same", "n"])

    return docs.mapInArrow(run, "gram long, same long, n long")


def linked(one: np.ndarray, others: list[np.ndarray]) -> list[bool]:
    """Whether each of ``others`` is similar to ``one``; all sets in one common order.

    The others form a prefix tree when sorted: ``counts[d]`` is the overlap of the
    current branch after ``d`` shingles, kept for what the next set shares with it.
    """
    out, own = [False] * len(others), np.sort(one)
    before, counts = np.array([], np.uint64), np.zeros(1, np.int64)
    for i in sorted(range(len(others)), key=lambda i: others[i].astype(">u8").tobytes()):
        grams = others[i]
        both = min(len(before), len(grams), len(counts) - 1)
        differ = np.nonzero(before[:both] != grams[:both])[0]
        depth = int(differ[0]) if len(differ) else both
        counts = counts[:depth + 1]
        # I / (a + b - I) >= s  <=>  I >= s (a + b) / (1 + s)
        least = -(-SIMILARITY * (len(one) + len(grams)) // (100 + SIMILARITY))
        while depth < len(grams) and counts[-1] + min(len(grams) - depth, len(one) - counts[-1]) >= least:
            step = grams[depth:depth + 64]
            found = own[np.minimum(np.searchsorted(own, step), len(own) - 1)] == step
            counts = np.concatenate([counts, counts[-1] + np.cumsum(found)])
            depth += len(step)
        out[i] = depth == len(grams) and bool(counts[-1] >= least)
        before = grams
    return out


def verified(pairs: DataFrame, docs: DataFrame, classes: DataFrame) -> DataFrame:
    """The rows of ``pairs`` (classes ``a``, ``b``) that are similar. The text of each class
    is that of its first document."""
    needed = stored(pairs.select(F.explode(F.array("a", "b")).alias("same")).distinct().join(classes, "same")
                    .select(F.col("first").alias("id"), "same"))
    # Picking texts again costs less than a copy of them, unless they have to be shuffled for it.
    texts = docs.join(F.broadcast(needed), "id") if needed.count() <= SENT_IDS else stored(docs.join(needed, "id"))
    degrees = pairs.groupBy("a").agg(F.ceil(F.count("*") / TREE_SETS).alias("trees"))
    dealt = pairs.join(degrees, "a").withColumn("tree", F.pmod(F.xxhash64("b"), F.col("trees")).cast("int"))
    text = texts.select(F.col("same").alias("c"), "text")
    ones = dealt.select("a", "tree").distinct().join(text, F.col("a") == F.col("c")).select("a", "tree", F.lit(None).cast("string").alias("b"), "text")
    others = dealt.join(text, F.col("b") == F.col("c")).select("a", "tree", F.col("b").cast("string").alias("b"), "text")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        # Several rows can have one id, so each text is known by its own set.
        sets = {_signature(s): s for s in map(shingles, rows["text"])}
        a, wanted = int(rows["a"].iloc[0]), rows["b"].dropna().astype("int64").unique().tolist()
        found = linked(sets[a], [sets[b] for b in wanted])
        return pd.DataFrame({"a": a, "b": [b for b, ok in zip(wanted, found) if ok]}, dtype="int64")

    return ones.unionByName(others).groupBy("a", "tree").applyInPandas(compare, "a long, b long")


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that links reach, for all nodes of
    ``edges`` (a, b). Each turn links every node's larger neighbours, then its smaller
    ones, to the smallest it knows; paths shrink to stars."""
    now = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    mark = None
    while True:
        both = now.union(now.select("b", "a")).toDF("a", "b")
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a").select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b"))
        now = stored(small.where("a <> b").distinct())
        found = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38)"))).first()
        if found == mark:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")) \
                .union(now.select("b", "b")).distinct()
        mark = found


def _can_reach(met: str, a: str, b: str) -> Column:
    """Whether sets of ``a`` and ``b`` shingles that share ``met`` of their first ones can be
    similar. The set whose first shingles end earlier in the common order has met all it
    shares up to there, so the rest of it bounds what may follow."""
    after = lambda n: F.ceil(F.lit(SIMILARITY) * F.col(n) / 100) - 1
    return (F.col(met) + F.greatest(after(a), after(b))) * (100 + SIMILARITY) >= (F.col(a) + F.col(b)) * SIMILARITY


def _between_components(met: DataFrame, reached: DataFrame | None) -> DataFrame:
    """The rows of ``met`` with their ``component``, for shingles that join several."""
    placed = met.withColumn("component", F.col("same")) if reached is None else \
        met.join(reached.withColumnRenamed("node", "same"), "same", "left").withColumn("component", F.coalesce("component", "same"))
    several = placed.groupBy("gram").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y").select("gram")
    return placed.join(several, "gram")


def _meetings(rest: DataFrame) -> int:
    """How often two classes of different components meet on a shingle."""
    sizes = rest.groupBy("gram", "component").agg(F.count("*").cast("double").alias("k")) \
        .groupBy("gram").agg((F.sum("k") * F.sum("k") - F.sum(F.col("k") * F.col("k"))).alias("twice"))
    return int((sizes.agg(F.sum("twice")).first()[0] or 0) / 2)


def _best_hubs(rest: DataFrame, turn: int) -> DataFrame:
    """For each class ``b`` one class ``a`` of another component to compare it with: among
    those that a hash of the turn picks for its shingles, the one picked most often."""
    hubs = rest.groupBy("gram").agg(F.min(F.struct(F.xxhash64("same", F.lit(turn)), "same", "n", "component")).alias("hub"))
    return rest.join(hubs, "gram").where("component <> hub.component") \
        .groupBy(F.col("hub.same").alias("a"), F.col("hub.n").alias("na"), F.col("same").alias("b"), "n").count() \
        .where(_can_reach("count", "na", "n")).groupBy("b").agg(F.max_by("a", F.struct("count", "a")).alias("a")).select("a", "b")


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Per document ``key``, ``n_shingles`` and ``component_id``: the smallest key that
    links reach, its own included.

    Documents without words have no shingles and stand alone. Rows with a null key are
    left out; rows that repeat a key get a result each.
    """
    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).where("id is not null")
    facts = stored(set_facts(docs))
    sets = facts.where("gram is null").drop("gram")
    classes = stored(sets.where("n > 0").groupBy("same").agg(F.min("id").alias("first")))
    heads = first_shingles(docs, common_shingles(facts, sets.count()))
    groups = heads.groupBy("gram").agg(F.min("same").alias("x"), F.max("same").alias("y")).where("x < y").select("gram")
    met = stored(heads.join(groups, "gram").distinct())
    links, reached, turn, before, few = None, None, 0, math.inf, MEETINGS * met.count()
    compared = docs.sparkSession.createDataFrame([], "a long, b long")
    while True:
        rest = stored(_between_components(met, reached))
        meetings = _meetings(rest)
        if meetings <= few or meetings > LEFT * before:
            break
        before = meetings
        tried = stored(_best_hubs(rest, turn))
        new = stored(verified(tried, docs, classes))
        compared = compared.union(tried.select(F.least("a", "b"), F.greatest("a", "b")))
        if new.isEmpty():
            break
        links, turn = new if links is None else links.union(new), turn + 1
        reached = components(links)
    left, right = (rest.select("gram", *[F.col(c).alias(c + side) for c in ("same", "n", "component")]) for side in "12")
    pairs = left.join(right, "gram").where((F.col("same1") < F.col("same2")) & (F.col("component1") != F.col("component2"))
                                           & (F.least("n1", "n2") * 100 >= F.greatest("n1", "n2") * SIMILARITY)) \
        .groupBy(F.col("same1").alias("a"), F.col("same2").alias("b"), "n1", "n2").count().where(_can_reach("count", "n1", "n2")).select("a", "b") \
        .join(compared, ["a", "b"], "left_anti")
    more = stored(verified(stored(pairs), docs, classes))
    if links is None or not more.isEmpty():
        reached = components(more if links is None else links.union(more))
    named = reached.join(classes.withColumnRenamed("same", "node"), "node")
    smallest = named.groupBy("component").agg(F.min("first").alias("smallest"))
    owners = named.join(smallest, "component").select(F.col("node").alias("same"), "smallest")
    return sets.join(classes, "same", "left").join(owners, "same", "left").select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("smallest", "first", "id").alias("component_id"))
