"""Importance draws, ranked search, token counts and source targets against plain
calculations over rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from tokenizers import Tokenizer

from orderscope.llm import html_text, importance, lexical_search, mixing, token_counts, word_bytes

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text: str | None) -> list[str]:
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def prose(seed: int, n: int) -> str:
    r = random.Random(seed)
    return "".join(r.choice("the of and river stone cloud lamp Green WINDOW paper É straße 12".split()) + r.choice([" ", ", ", ". ", "\n", "  ", "-"]) for _ in range(n))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    texts = [None, "", " \n ", "one", "river", prose(1, 30), prose(1, 30), "the " * 400, "x" * 70_000 + " lamp", "ÀÉ é  lamp  \n  lamp",
             "a<|endoftext|> b <|endoftext|>", *(prose(i, 5 + 7 * i % 90) for i in range(2, 60))]
    return [*enumerate(texts), (5, prose(1, 30)), (None, prose(3, 40))]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, 7, "own") for i, t in rows], "doc_id long, text string, score long, row string").repartition(3)


def test_words_match_the_pattern(rows):
    import pyarrow as pa

    found = []
    for part in word_bytes.slices(pa.array([t for _, t in rows])):
        split = word_bytes.split(part)
        number, distinct = split.numbered()
        names = [distinct[i].as_py().decode().rstrip(" ") for i in number]
        found += [list(x) for x in np.split(np.array(names, object), np.cumsum(split.counts)[:-1])]
    assert found == [words(t) for _, t in rows]


def test_importance_draw_matches_plain_calculation(spark, docs, rows):
    def buckets(text):
        w = words(text)
        return [zlib.crc32(" ".join(w[i:i + k]).encode()) % 10_000 for k in (1, 2, 3) for i in range(len(w) - k + 1)]

    target = [prose(90, 50), None, "lamp lamp river"]
    s, t = Counter(b for _, x in rows for b in buckets(x)), Counter(b for x in target for b in buckets(x))
    expected = []
    for i, text in rows:
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000)))) for b in buckets(text))
        h = int(hashlib.sha256(f"42:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        expected.append((i, len(buckets(text)), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), len(words(text)) >= 20))
    long_enough = sorted((r for r in expected if r[4]), key=lambda r: (-r[3], r[0] is None, r[0]))
    drawn = [r[:4] for r in long_enough[:30 * len(long_enough) // 100]]

    weighted = importance.weighted(docs, spark.createDataFrame([(x,) for x in target], "text string"))
    found = importance.with_draw(weighted, percent=30).select("doc_id", "importance.n_features", "importance.weight", "draw.score", "draw.rank", "score", "row").collect()
    assert Counter(tuple(r)[:4] for r in found) == Counter(r[:4] for r in expected)
    assert [tuple(r)[:4] for r in sorted((r for r in found if r["rank"]), key=lambda r: r["rank"])] == drawn
    assert {tuple(r)[5:] for r in found} == {(7, "own")}


def test_importance_of_an_empty_table(docs):
    assert importance.with_draw(importance.weighted(docs.limit(0), docs)).count() == 0
    assert importance.weighted(docs, docs.limit(0)).where("importance.weight is null").count() == 0


@pytest.mark.parametrize("k", [3, 50])
def test_search_matches_plain_scores(spark, docs, rows, k, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_DOCS", 3)
    items = [("a", "the river lamp"), ("b", "É straße, window 12 nowhere"), ("c", None), ("d", "nowhere"), (None, "green"), ("a", "Stone stone")]
    counts = [(i, Counter(words(t))) for i, t in rows]
    n, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    expected = set()
    for item in {i for i, _ in items}:
        terms = {w for i, t in items if i == item for w in words(t)}
        scores = []
        for key, c in counts:
            m = 50 + 50 * c.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * sum(w in x for _, x in counts) + 1))) * (10**9 * c[w] // (1000 * c[w] + 20 * m)) for w in terms)
            if score > 0 and key is not None:
                scores.append((-score, key))
        expected |= {(item, r, key, -s) for r, (s, key) in enumerate(sorted(scores)[:k], 1)}
    found = lexical_search.search(docs, spark.createDataFrame(items, "item_id string, text string"), k)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert {tuple(r) for r in found.collect()} == expected


def test_search_skips_blocks_without_changing_results():
    r = np.random.default_rng(3)
    scores = np.where(r.random((4000, 40)) < 0.1, r.integers(1, 1000, (4000, 40)), 0)
    scores[:, 0] = r.integers(1, 4, 4000)
    terms = np.array([0, 3, 7, 9])
    shard = lexical_search.Shard(np.arange(4000), scores, [terms] * 40)
    best = lexical_search.Best(10)
    shard.search(terms, best)
    total = scores[:, terms].sum(axis=1)
    assert best.keys.tolist() == np.lexsort((np.arange(4000), -total))[:10].tolist()
    assert 0 not in shard.lists  # the list of a term that nearly all have was never needed


def test_token_counts_match_the_library(docs, rows):
    library = Tokenizer.from_file(VOCABULARY)
    library.no_truncation()
    expected = Counter((i, len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in rows)
    assert Counter(tuple(r) for r in token_counts.with_token_count(docs, VOCABULARY).select("doc_id", "n_tokens").collect()) == expected


def test_token_counts_with_any_white_space():
    library = Tokenizer.from_file(VOCABULARY)
    with open(VOCABULARY, encoding="utf-8") as f:
        own = token_counts.TokenCounts(token_counts.BytePairs(f.read()))
    r = random.Random(1)
    some = ["a", "the", " ", "  ", "\n", "\t", "é", "'s", "12", ".", "\xa0", "\u3000", "<|endoftext|>", "\x1c", "你"]
    texts = ["".join(r.choice(some) for _ in range(r.randrange(12))) for _ in range(3000)]
    texts += ["".join(r.choice("etaoinshrdlu") for _ in range(r.randrange(1, 60))) for _ in range(2000)]
    assert own.of_all([t.encode() for t in texts]).tolist() == [len(library.encode(t, add_special_tokens=False).ids) for t in texts]


@pytest.mark.parametrize("sizes", [[100, 200], [100, 210], [5, 5, 5, 5], [1, 1000, 3, 3, 900], [0, 10], [7]])
def test_source_targets_with_ties(spark, sizes):
    rows = spark.createDataFrame([(f"s{i}", n, i) for i, n in enumerate(sizes)], "source string, size long, draw long")
    weights = {i: i % 3 + 1 for i in range(len(sizes))}
    left, target = Fraction(sum(sizes)), {}
    while weights:  # fill the sources that reach three times their size, share the rest anew
        level = left / sum(weights.values())
        full = [i for i, w in weights.items() if 3 * sizes[i] < level * w]
        target |= {i: 3 * sizes[i] for i in full} if full else {i: level * w for i, w in weights.items()}
        left -= sum(3 * sizes[i] for i in full)
        weights = {i: w for i, w in weights.items() if i not in target}
    found = {r["source"]: r["target"] for r in mixing.targets(rows).collect()}
    assert found == pytest.approx({f"s{i}": float(t) for i, t in target.items()})
    taken = mixing.with_shares(rows).groupBy("source").agg({"mix.taken": "sum"}).collect()
    assert all(abs(r[1] - found[r[0]]) <= 1 for r in taken)


def test_mix_keeps_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "a", "one two three", 9, "x", "y")], "doc_id long, source string, text string, size long, draw string, mix string")
    assert [tuple(r) for r in mixing.mixed(docs).collect()] == [(1, "a", "one two three", 9, "x", "y")]


@pytest.mark.parametrize("html, text", [
    ("<p>a text here.<![foo[bar]]> more</p>", "a text here. more"),
    ("<article><p>Real text, here.</p><div class='user-comments'>No</div><div class='google-ads'>No</div></article>", "Real text, here."),
    ("<article><table><tr><td>a<td>b<tr><td>c</table></article>", "a b c"),
    ("<article>" + "<div>deep, " * 3000 + "</article>", ("deep, " * 3000).strip()),
])
def test_page_text_of_unusual_markup(html, text):
    assert html_text.main_text(html) == text


def test_page_text_with_an_unfinished_declaration():
    assert html_text.main_text("<p>one.</p><![").startswith("one.")
