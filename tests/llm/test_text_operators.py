"""Text operators against brute force, exact round trips and held-out labels, on rows
made up for the tests: nulls, empty and long texts, copies and clashing names."""

from __future__ import annotations

import math
import os
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer
from orderscope.llm import bpe, html_text, mixing, near_duplicates, quality, repeated_text, top_k, toxicity, warc
from orderscope.llm.shared import stored

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def prose(seed: int, n: int) -> str:
    """Made-up text from a small vocabulary."""
    r = random.Random(seed)
    return " ".join(r.choice("the of and river stone cloud lamp green window paper seven road".split()) + str(r.randrange(9)) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    base, near = prose(1, 120), prose(1, 120).split()
    near[60] = "changed"
    passage = prose(2, 60)
    rows = [None, "", "  \n\t ", "one Two", "ONE two", base, base, " ".join(near), f"{prose(3, 80)} {passage}", f"{passage} {prose(4, 90)}",
            "go " * 300, prose(5, 4000), "é" * 60, "é" * 61 + "x", base.upper()]
    return dict(enumerate(rows))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, f"s{i % 3}" if i % 5 else None, "other", 1) for i, t in texts.items()],
                                 "doc_id long, text string, source string, id string, n int")


def test_near_duplicates_match_brute_force(docs, texts):
    sets = {}
    for i, t in texts.items():
        w = (t or "").encode().lower().split()
        sets[i] = {tuple(w[j:j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
    parent = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    parent[a] = parent[b] = min(parent[a], parent[b])
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates.near_duplicates(docs).collect()}
    assert found == {i: (len(s), parent[i]) for i, s in sets.items()}


def test_few_candidates_are_compared_once(spark, monkeypatch):
    calls, verified = [], near_duplicates.verified
    monkeypatch.setattr(near_duplicates, "verified", lambda *a: calls.append(1) or verified(*a))
    near = prose(21, 120).split()
    near[60] = "changed"
    # Made-up rows: keys 1 and 3 come twice, key 3 with two texts.
    rows = [(1, prose(21, 120)), (1, prose(21, 120)), (2, " ".join(near)), (3, prose(22, 90)), (3, prose(23, 90)), (4, prose(22, 90) + " end")]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["component_id"]) for r in found) == [(1, 1), (1, 1), (2, 1), (3, 3), (3, 3), (4, 3)]
    assert len(calls) == 1


def test_prefix_tree_finds_the_similar_sets():
    r = np.random.default_rng(1)
    one = np.unique(r.integers(0, 900, 300).astype(np.uint64))
    others = [np.unique(np.where(r.random(len(one)) < p, r.integers(0, 900, len(one)), one).astype(np.uint64)) for p in np.linspace(0, 0.5, 40)]
    same = [100 * len(np.intersect1d(one, o)) >= 75 * len(np.union1d(one, o)) for o in others]
    assert near_duplicates.linked(one, others) == same and 0 < sum(same) < 40


def test_repeated_text_matches_brute_force(docs, texts):
    seen, expected = set(), {}
    for i, t in texts.items():
        data = (t or "").encode()
        own = [data[j:j + 50] for j in range(len(data) - 49)]
        gone = {k for j, w in enumerate(own) if w in seen for k in range(j, j + 50)}
        seen.update(own)
        expected[i] = bytes(b for k, b in enumerate(data) if k not in gone)
    found = {r["doc_id"]: bytes(r["kept"]) for r in repeated_text.without_repeats(docs).collect()}
    assert found == expected


def test_repeated_passages_are_few_ranges(spark):
    # Made-up texts: copies with other surroundings, changed letters and long runs of one letter.
    r, rows = random.Random(9), []
    shared = [prose(i, 40) for i in range(5)]
    for i in range(120):
        part = list(r.choice(shared)[r.randrange(90):])
        for _ in range(i % 3):
            part[r.randrange(len(part))] = "#"
        rows.append((i, prose(i + 50, r.randrange(20)) + "".join(part) + r.choice(["", "ab" * r.randrange(80), prose(i, 9)])))
    table = spark.createDataFrame(rows, "id long, text string").repartition(3)
    found = {x["id"]: x["spans"] for x in repeated_text.repeated_spans(table).collect()}
    seen, n_strings = set(), 0
    for i, text in rows:
        own = [text[j:j + 50] for j in range(len(text) - 49)]
        starts = [j for j, w in enumerate(own) if w in seen]
        seen.update(own)
        n_strings += len(starts)
        assert {k for j in starts for k in range(j, j + 50)} == {k for s in found.get(i, []) for k in range(s["start"], s["end"])}
    assert sum(map(len, found.values())) < n_strings / 5


def test_strings_are_compared_in_bounded_memory():
    # Made-up bytes: 400 names, each with two passages that share all but their first byte.
    rows = np.random.default_rng(5).integers(0, 256, (400, 20_000), np.uint8)
    texts = [start + row.tobytes() for row in rows for start in (b"a", b"b")]
    n = len(texts)
    batch = pa.RecordBatch.from_arrays([
        pa.array(np.arange(n, dtype=np.int32) // 2), pa.array(np.arange(n)), pa.array(np.zeros(n, np.int32)), pa.array(np.full(n, 20_001, np.int32)),
        pa.array(texts, pa.binary()), pa.array(np.zeros(n, bool))], names=["name", "id", "start", "end", "bytes", "gone"])
    tracemalloc.start()
    found = pa.Table.from_batches(repeated_text._repeated_strings(iter([batch])))
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 300e6
    assert sorted(map(tuple, (x.values() for x in found.to_pylist()))) == [(i, 1, 20_001) for i in range(1, n, 2)]


def test_quality_facts_and_verdicts(docs, texts):
    rows = quality.with_quality(docs.withColumn("quality", docs.n), docs.where("doc_id in (5, 11)")).collect()
    for r in rows:
        w = (texts[r["doc_id"]] or "").split()
        windows = Counter(zip(w, w[1:], w[2:]))
        repeated = {i + k for i in range(len(w) - 2) if windows[w[i], w[i + 1], w[i + 2]] > 1 for k in range(3)}
        q = r["quality"]
        assert (q["n_words"], q["word_chars"], q["n_repeat_words"]) == (len(w), sum(map(len, w)), len(repeated))
        assert q["base_failed"] == (len(w) < 50 or 2 * len(repeated) > len(w)) and not (q["base_failed"] and q["kept"])


def test_quality_scores_do_not_blur_with_many_grams(spark):
    # Made-up words: every tenth document is junk from a few words, the others have a large vocabulary.
    r = random.Random(7)
    rows = [(i, " ".join(f"zz{r.randrange(20)}" if i % 10 == 0 else f"w{r.randrange(60000)}" for _ in range(500))) for i in range(600)]
    rows += [rows[0], (None, rows[1][1])]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    grams = [[*w, *zip(w, [*w[1:], None])] for w in (t.split() for _, t in rows)]
    good = [i is not None and i % 10 in (1, 2, 3, 4) for i, _ in rows]
    n, m = Counter(g for x in grams for g in x), Counter(g for x, y in zip(grams, good) if y for g in x)
    share = m.total() / n.total()
    expected = sorted((i or -1, sum(math.log((m[g] + 20) / (n[g] * share + 20)) for g in x) / len(x)) for (i, _), x in zip(rows, grams))
    found = quality.with_quality(table, table.where("doc_id % 10 in (1, 2, 3, 4)")).collect()
    assert np.allclose(sorted((q["doc_id"] or -1, q["quality"]["score"]) for q in found), expected, atol=1e-6)
    assert {q["doc_id"] for q in found if q["quality"]["score"] < quality.THRESHOLD} == set(range(0, 600, 10))


@pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="no vocabulary files")
def test_tokens_match_the_library_and_round_trip(docs, texts):
    library = Tokenizer.from_file(VOCABULARY)
    pairs = bpe.BytePairs(open(VOCABULARY, encoding="utf-8").read())
    r = random.Random(3)
    for _ in range(500):
        text = "".join(r.choices([*"  \n\t'sdtreé中१²😀 \x85.!-AZ09", "<|endoftext|>", "don't"], k=r.randrange(15)))
        assert np.frombuffer(pairs.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    ids = bpe.encoded(docs, VOCABULARY)
    assert {x["doc_id"]: x["decoded"] for x in bpe.decoded(ids, VOCABULARY).collect()} == {i: t or "" for i, t in texts.items()}


def test_mix_meets_targets(spark, docs):
    rows = [(i, prose(i, 5 + i % 40), f"s{min(i % 7, 2)}") for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    shares = mixing.with_shares(mixing.sized(table)).toPandas()
    total = shares.assign(taken=[m["taken"] for m in shares.mix], target=[m["target"] for m in shares.mix]).groupby("source").agg(
        size=("size", "sum"), taken=("taken", "sum"), target=("target", "first"))
    assert (total.taken - total.target).abs().max() <= 1 and (total.target <= 3 * total["size"]).all()
    assert total.target.sum() == pytest.approx(total["size"].sum())
    mixed = mixing.mixed(table)
    assert mixed.columns == table.columns
    assert sum(len(r["text"].split()) for r in mixed.collect()) == total.taken.sum()
    assert mixing.mixed(docs).columns == docs.columns


def test_archives_round_trip(spark):
    body = "<p>" + "x" * 200
    pages = [(1, "http://a/", "short"), (2, None, "short"), (3, "http://ü/\n", body), (4, "http://b/", body), (5, "http://c/", None), (6, "", body + "é" * 70000)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    back = {r["page_id"]: r for r in warc.read_archives(warc.write_archives(frame)).collect()}
    assert {i: r["refers_to"] for i, r in back.items()} == {1: None, 2: None, 3: None, 4: 3, 5: None, 6: None}
    for i, _, html in pages:
        data = (html or "").encode()
        assert back[i]["payload_bytes"] == len(data) and (back[i]["payload"] is None) == (i == 4)
        assert i == 4 or bytes(back[i]["payload"]) == data


def test_main_text_leaves_out_the_rest():
    page = """<html><head><title>T</title></head><body><header>Site</header><nav><a>Menu</a></nav><div class="cookie-notice">We use</div>
    <article><h1>Title &amp; more</h1><p>First  <b>bo</b>ld line,<br>and  more text here.<p>Second.<form>Mail</form></p>
    <section id="comments"><p>A long comment by a reader, which is not part of it.</p></section></article><aside>Links</aside><footer>End</footer></body>"""
    assert html_text.main_text(page) == "Title & more First bold line, and more text here. Second."
    assert [html_text.main_text(x) for x in (None, "", "<nav>a</nav>", "plain  text")] == ["", "", "", "plain text"]


def test_main_text_survives_names_that_mention_other_blocks():
    text = "A first sentence, long enough. " * 5 + "The end."
    for name in ("content no-sidebar", "site has-sidebar", "post category-social", "post comments-open", "has-header-image", "sidebar", "search"):
        for page in (f"<div class='{name}'><article><p>{text}</p></article></div>", f"<article class='{name}'><p>{text}</p></article>",
                     f"<div id='{name}'><p>{text}</p><div class='site-footer'>Imprint, terms.</div></div>", f"<form class='{name}'><main>{text}</main></form>"):
            assert html_text.main_text(f"<body><nav>Home</nav>{page}<div class='cookie-notice'>We use them.</div></body>") == text
    assert html_text.main_text(f"<main><p>{text}</p></main><div id='comments'><article>{text[:90]}</article><article>{text[:99]}</article></div>") == text


def test_main_text_keeps_paragraphs_beside_a_long_block():
    code, text = "call(a, b); " * 1700, "A sentence of the article, with a comma. " * 7
    page = f"<body><ul><li>Home</li><li>News</li></ul><div><div><h1>Title</h1></div><div><pre>{code}</pre></div><section><p>{text}</p><p>{text}</p></section></div></body>"
    assert html_text.main_text(page) == " ".join(f"Title {code} {text} {text}".split())
    page = f"<body><div><h2>A heading</h2><div><p>{text}</p></div></div></body>"
    assert html_text.main_text(page) == f"A heading {text}".strip()


def test_top_k_matches_brute_force(spark):
    r = np.random.default_rng(2)
    vectors = r.integers(-3, 4, (400, 6)).astype(float)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000, None), (1001, [float("nan")] * 6)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    found = top_k.top_k(table.where("vec_id % 20 = 0"), table, 7, block_rows=90).collect()
    expected = {(q, k + 1, int(c), int(vectors[q] @ vectors[c])) for q in range(0, 400, 20)
                for k, c in enumerate([c for c in np.lexsort((np.arange(400), -(vectors @ vectors[q]))) if c != q][:7])}
    assert {tuple(x) for x in found} == expected


def test_toxicity_on_unseen_texts(spark):
    # Made-up insults stand in for real ones.
    insult = ["grumbol", "vexnard"]
    rows = [(i, f"{prose(i, 40)} {insult[i // 3 % 2] if i % 3 == 0 else ''} {prose(i + 999, 10)}", int(i % 3 == 0)) for i in range(240)]
    table = stored(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    new = [(1, "you GRUMB0L"), (2, "nice day"), (3, "vехnаrd, again"), (4, None), (5, "a grumbol fish")]
    both = table.select("doc_id", "text").union(spark.createDataFrame([(i + 1000, t) for i, t in new], "doc_id long, text string"))
    scores = {r["doc_id"]: r["toxicity"] for r in toxicity.with_toxicity(both, table, exceptions=("grumbol fish",)).collect()}
    assert [scores[i + 1000] >= 0.7 for i, _ in new] == [True, False, True, False, False]


def test_toxicity_learns_rare_terms(spark):
    # Made-up insults: one in most toxic texts, one in five of 700.
    rows = [(i, f"some plain words {'grumbol' if i < 695 else 'vexnard' if i < 700 else 'again'}", int(i < 700)) for i in range(1400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    terms = toxicity.lexicon(table, table)
    assert set(terms) == {"grumboi", "vexnard"} and 0 < terms["vexnard"] < terms["grumboi"]


def test_empty_tables(docs):
    none = docs.where("false")
    assert near_duplicates.near_duplicates(none).count() == repeated_text.without_repeats(none).count() == 0
    assert mixing.mixed(none).count() == quality.with_quality(none, none).count() == 0
    assert warc.read_archives(warc.write_archives(none.selectExpr("doc_id page_id", "text url", "text html"))).count() == 0
