"""Near-duplicate passages against brute force, on texts made up for the tests."""

from __future__ import annotations

import random

import numpy as np

from orderscope.llm import passages as p


def test_compact_windows_stand_for_every_passage_once():
    values = np.random.default_rng(3).integers(0, 40, (2, 90)).astype(np.uint64)
    found = {}
    for row, at, first, last in zip(*p.compact_windows(values, 7)):
        for i in range(max(first, at - 6), min(at, last - 6) + 1):
            assert (row, i) not in found
            found[row, i] = at
    assert found == {(r, i): i + int(values[r, i:i + 7].argmin()) for r in range(2) for i in range(84)}
    assert len(p.compact_windows(values[:, :6], 7)[0]) == 0


def _words(r: random.Random, n: int) -> list[str]:
    return [f"w{r.randrange(5000)}" for _ in range(n)]


def test_near_passages_match_brute_force(spark):
    r, texts = random.Random(11), {}
    shared = [_words(r, 70) for _ in range(12)]
    for i in range(90):
        part = list(shared[i % 12])
        for _ in range(i % 4):  # up to three changed words
            part[r.randrange(70)] = "Changed"
        texts[i] = _words(r, r.randrange(60)) + (part if i < 60 else []) + _words(r, r.randrange(90))
    rows = [(i, " ".join(t), 1) for i, t in texts.items()] + [(200, None, 1), (201, "", 1), (202, " short Text\n", 1), (None, " ".join(texts[0]), 1), (0, " ".join(texts[0]), 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id int")

    def passages(t):
        runs = [tuple(w.lower() for w in t[i:i + 5]) for i in range(len(t) - 4)]
        return [set(runs[i:i + 46]) for i in range(len(runs) - 45)]

    sets = {i: passages(t) for i, t in texts.items()}
    expected = {}  # words in passages that resemble one of an earlier document
    for i in texts:
        near = [x for x, a in enumerate(sets[i]) if any(4 * len(a & b) >= 3 * len(a | b) for j in range(i % 12, i, 12) for b in sets[j])]
        if near:
            expected[i] = len({x + k for x in near for k in range(50)})
    result = p.with_near_passages(docs).collect()
    assert len(result) == len(rows) and result[0].asDict().keys() == {"doc_id", "text", "id", "passages"}
    found = {x["doc_id"]: x["passages"] for x in result if x["passages"]["others"]}
    assert len(expected) > 30 and set(found) <= set(expected) and len(found) >= 0.9 * len(expected)
    assert all(o < i and o % 12 == i % 12 and 50 <= x["n_words"] <= expected[i] for i, x in found.items() for o in x["others"])
    assert p.with_near_passages(docs.limit(0)).count() == 0


def test_a_passage_is_found_behind_many_that_share_only_a_part_of_it(spark):
    # Made-up words: 20 documents hold one half of the passage each, only document 20 holds all of it.
    r = random.Random(5)
    passage = _words(r, 60)
    texts = [_words(r, 60) + (passage[:32] if i % 2 else passage[28:]) + _words(r, 60) for i in range(20)]
    changed = [*passage[:30], "changed", *passage[31:]]
    texts += [_words(r, 60) + passage + _words(r, 60), _words(r, 60) + changed + _words(r, 60)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {x["doc_id"]: x["passages"]["others"] for x in p.with_near_passages(docs).collect() if x["passages"]["others"]}
    assert found == {21: [20]}
