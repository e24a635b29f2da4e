"""Ranked search for the documents that share the most telling terms with each query.

A pass over all documents keeps, of every whole text, the terms that any query has. The
search then goes through these rows shard by shard. In a shard, each term's posting list
is cut into blocks of similar documents, and each block has a summary: per term, the
highest score that any of its documents gets for it. The summed summary is a bound that
no document of the block can exceed, so blocks below the query's current last place are
skipped without changing the result. Every task keeps one list of the best per query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderscope.llm.shared import stored
from orderscope.llm.word_bytes import slices, split

#: Bytes of query text that are searched for in one pass; more queries take more passes.
QUERY_BYTES = 1 << 20
#: Cells (documents times query terms) of a shard's score table.
SHARD_CELLS = 1 << 23
#: Documents per block, on average.
BLOCK_DOCS = 32
#: Numbers that stand for a document when similar ones are sought.
SKETCH = 16


class Queries(NamedTuple):
    """Queries as sorted, distinct numbers of terms in ``vocabulary``."""

    items: list
    vocabulary: pa.Array
    terms: list[np.ndarray]


def queries(rows: list[tuple]) -> Queries:
    """Queries from (item, text) rows. Rows of one item form one query."""
    texts: dict = {}
    for item, text in rows:
        texts.setdefault(item, []).append(text or "")
    vocabulary, terms = {}, []
    for part in slices(pa.array([" ".join(t) for t in texts.values()], pa.string())):
        words = split(part)
        number, distinct = words.numbered()
        numbers = np.array([vocabulary.setdefault(w, len(vocabulary)) for w in distinct.to_pylist()], np.int64)[number]
        terms += [np.unique(own) for own in np.split(numbers, np.cumsum(words.counts)[:-1])]
    return Queries([*texts], pa.array([*vocabulary], pa.binary()), terms)


def indexed(docs: DataFrame, vocabulary: pa.Array, text: str, key: str) -> DataFrame:
    """Per document: ``key``, ``n`` (terms in the whole text), and the numbers and counts of
    those in ``vocabulary``, packed as 32-bit numbers. Stored, since it is read three times."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("struct<n: bigint, terms: binary, counts: binary>")
    def terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = []
            for part in slices(texts):
                words = split(part)
                number, distinct = words.numbered()
                term = pc.fill_null(pc.index_in(distinct, value_set=shared.value), -1).to_numpy().astype(np.int64)[number]
                found = np.repeat(np.arange(len(part)), words.counts)[term >= 0] * len(shared.value) + term[term >= 0]
                cells, counts = np.unique(found, return_counts=True)
                at = np.searchsorted(cells, np.arange(len(part) + 1) * len(shared.value))
                term, counts = (cells % len(shared.value)).astype("<i4"), counts.astype("<i4")
                rows += [(int(n), term[a:b].tobytes(), counts[a:b].tobytes()) for n, a, b in zip(words.counts, at, at[1:])]
            yield pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*rows) if rows else ((), (), ()), (pa.int64(), pa.binary(), pa.binary()))], ["n", "terms", "counts"])

    return stored(docs.select(F.col(key).cast("long").alias("key"), terms(text).alias("found")).select("key", "found.*"))


def term_weights(index: DataFrame, n_terms: int, n_docs: int) -> np.ndarray:
    """Thousandths of the log of all documents over those with the term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(n_terms, np.int64)
        for batch in batches:
            n += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), "<i4"), minlength=n_terms)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(n_terms)), pa.array(n)], names=["term", "n"])

    holding = dict.fromkeys(range(n_terms), 0)
    for r in index.select("terms").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        holding[r["term"]] = r["n"]
    return np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holding.values()], np.int64)


class Best:
    """The best documents of one query so far: highest score first, then smallest key."""

    def __init__(self, k: int):
        self.k, self.scores, self.keys = k, np.empty(0, np.int64), np.empty(0, np.int64)

    @property
    def least(self) -> int:
        """A document needs this score to get in."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, scores: np.ndarray, keys: np.ndarray) -> None:
        good = scores >= self.least
        if good.any():
            scores, keys = np.concatenate([self.scores, scores[good]]), np.concatenate([self.keys, keys[good]])
            order = np.lexsort((keys, -scores))[:self.k]
            self.scores, self.keys = scores[order], keys[order]


class Shard:
    """Some documents with a score per query term, and their posting lists in blocks."""

    def __init__(self, keys: np.ndarray, scores: np.ndarray, partners: list[np.ndarray]):
        self.keys, self.scores, self.partners = keys, scores, partners
        self.highest = scores.max(axis=0)
        size = np.sqrt(np.square(scores, dtype=np.float64).sum(axis=1, keepdims=True))
        signs = np.random.default_rng(0).choice(np.float32([-1, 1]), (scores.shape[1], SKETCH))
        self.sketch = (scores / np.maximum(size, 1)).astype(np.float32) @ signs
        self.lists: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}

    def blocks(self, term: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The documents with a term by block, where each block starts (and the last one
        ends), and per block the highest scores for the term's partners, the terms that
        stand with it in a query. Built when a query first needs them."""
        if term not in self.lists:
            docs = np.flatnonzero(self.scores[:, term])
            near = (self.sketch[docs] @ self.sketch[docs[::BLOCK_DOCS]].T).argmax(axis=1)
            order = np.argsort(near, kind="stable")
            docs, near = docs[order], near[order]
            starts = np.flatnonzero(np.diff(near, prepend=-1))
            highest = np.maximum.reduceat(self.scores[np.ix_(docs, self.partners[term])], starts, axis=0)
            self.lists[term] = docs, np.append(starts, len(docs)), highest
        return self.lists[term]

    def search(self, terms: np.ndarray, best: Best) -> None:
        """Brings ``best`` up to date with this shard's documents.

        Lists come by their highest score. Once all remaining ones together can't reach
        the last place, no document that only they hold can."""
        terms = terms[self.highest[terms] > 0]
        by_height = terms[np.argsort(-self.highest[terms], kind="stable")]
        rest = np.cumsum(self.highest[by_height][::-1])[::-1]
        seen = np.zeros(len(self.keys), bool)
        for term, most in zip(by_height, rest):
            if most < best.least:
                return
            docs, starts, highest = self.blocks(term)
            bounds = highest[:, np.searchsorted(self.partners[term], terms)].sum(axis=1)
            order = np.argsort(-bounds, kind="stable")
            at, step = 0, 2
            while at < len(order) and bounds[order[at]] >= best.least:
                now = order[at:at + step]
                now = now[bounds[now] >= best.least]
                found = np.concatenate([docs[starts[b]:starts[b + 1]] for b in now])
                found = found[~seen[found]]
                seen[found] = True
                best.add(self.scores[np.ix_(found, terms)].sum(axis=1), self.keys[found])
                at, step = at + step, 2 * step


def _search_block(docs: DataFrame, block: Queries, k: int, text: str, key: str) -> DataFrame:
    """(item number, rank, key, score) for queries whose terms fit in one pass."""
    spark, n_terms = docs.sparkSession, len(block.vocabulary)
    index = indexed(docs, block.vocabulary, text, key)
    size = index.agg(F.count_if(F.col("n") > 0).alias("docs"), F.sum("n").alias("terms")).first()
    weights = term_weights(index, n_terms, size["docs"])
    partners = [[] for _ in range(n_terms)]
    for terms in block.terms:
        for t in terms:
            partners[t].append(terms)
    shared = spark.sparkContext.broadcast((weights, block.terms, [np.unique(np.concatenate(p)) for p in partners]))
    # 38 digits, as the product can exceed 64 bits.
    length = F.expr(f"50 + bigint(cast(50 * n as decimal(19, 0)) * cast({size['docs']} as decimal(18, 0)) div {size['terms'] or 1})")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, queries, partners = shared.value
        best, rows = [Best(k) for _ in queries], max(1, SHARD_CELLS // n_terms)
        for batch in (b.slice(i, rows) for b in batches for i in range(0, b.num_rows, rows)):
            terms, counts = (batch.column(c).to_pylist() for c in ("terms", "counts"))
            row = np.repeat(np.arange(batch.num_rows), [len(t) // 4 for t in terms])
            term, n = (np.frombuffer(b"".join(x), "<i4").astype(np.int64) for x in (terms, counts))
            scores = np.zeros((batch.num_rows, n_terms), np.int64)
            scores[row, term] = weights[term] * (1_000_000_000 * n // (1000 * n + 20 * batch.column("length").to_numpy()[row]))
            shard = Shard(batch.column("key").to_numpy(), scores, partners)
            for own, found in zip(queries, best):
                shard.search(own, found)
        item = np.repeat(np.arange(len(queries)), [len(b.keys) for b in best])
        yield pa.RecordBatch.from_arrays([pa.array(item), *(pa.array(np.concatenate([getattr(b, c) for b in best])) for c in ("keys", "scores"))],
                                         names=["item", "key", "score"])

    found = index.where("key is not null and octet_length(terms) > 0").select("key", length.alias("length"), "terms", "counts") \
        .mapInArrow(search, "item long, key long, score long")
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "key"))
    return found.withColumn("rank", place).where(F.col("rank") <= k)


def search(docs: DataFrame, items: DataFrame, k: int = 50, text: str = "text", key: str = "doc_id",
           item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each item: ``item_key``,
    ``rank`` (from 1), ``key`` and ``score``. Equal scores go by key.

    A document's score sums over the item's distinct terms; rare terms weigh more, and a
    term's repeats and long documents count less and less. Keys are whole numbers; rows
    without one count in the statistics but are never found. Repeated rows are found one by
    one. Items with one key are one query, also those without a key; items without terms,
    null texts among them, find nothing.

    Items are taken in groups of about ``QUERY_BYTES`` of text, each with its own pass over
    the documents, so what is sent to the tasks stays small.
    """
    spark = docs.sparkSession
    names = items.select(F.col(item_key).alias("name"), F.col(item_text).alias("text"))
    size = names.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = size // QUERY_BYTES + 1
    out = None
    for group in range(groups):
        part = names.where(F.pmod(F.xxhash64("name"), F.lit(groups)) == group)
        block = queries([tuple(r) for r in part.collect()])
        if not len(block.vocabulary):
            continue
        numbers = spark.createDataFrame([*enumerate(block.items)], f"item long, name {items.schema[item_key].dataType.simpleString()}")
        found = _search_block(docs, block, k, text, key).join(F.broadcast(numbers), "item") \
            .select(F.col("name").alias(item_key), "rank", F.col("key").alias(key), "score")
        out = found if out is None else out.unionByName(found)
    if out is None:
        return items.select(item_key, F.lit(1).alias("rank"), F.lit(1).cast("long").alias(key), F.lit(1).cast("long").alias("score")).limit(0)
    return out
