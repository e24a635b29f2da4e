"""Toxicity by a weighted lexicon.

Texts are folded first: lower case, accents off, look-alike letters of other
scripts and digits or signs that stand for letters replaced. An Aho-Corasick
automaton finds all lexicon terms in one pass; terms inside an exception phrase do
not count. The weights found, over the logarithm of the text's length, give the
score through a logistic curve.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Letters that look like Latin ones, and signs that replace letters. 1, ! and | can
#: be i or l, so all of them, and l itself, fold to i.
LOOK_ALIKE = {
    "а": "a", "в": "b", "с": "c", "ԁ": "d", "е": "e", "һ": "h", "і": "i", "ј": "j", "к": "k", "м": "m", "н": "h", "о": "o",
    "р": "p", "ԛ": "q", "ѕ": "s", "т": "t", "у": "y", "ѵ": "v", "ԝ": "w", "х": "x",
    "α": "a", "β": "b", "ε": "e", "η": "n", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x",
    "ı": "i", "ß": "ss", "ø": "o", "đ": "d", "ł": "i",
    "0": "o", "1": "i", "!": "i", "|": "i", "l": "i", "3": "e", "4": "a", "@": "a", "5": "s", "$": "s", "7": "t", "8": "b", "9": "g",
    "​": "", "‌": "", "‍": "", "⁠": "", "﻿": "", "­": "",
}
_LETTERS = str.maketrans(LOOK_ALIKE)
#: Phrases in which a term is harmless.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "loser bracket", "scum of milk", "pond scum", "idiot proof", "moron test")
#: The lexicon is learned from at most this many labelled documents, chosen by hash.
LABELLED_ROWS = 20_000
#: A term must be in this many toxic documents, however many there are, and toxic in this
#: share of its uses. The fewer its uses, the lower its weight.
LEAST_DOCS, LEAST_SHARE = 4, 0.7


def folded(text: str) -> str:
    """The text with every run of anything but letters and digits as one space, and a
    space at both ends."""
    text = text.lower()
    if not text.isascii():
        text = "".join(c for c in unicodedata.normalize("NFKD", text) if not unicodedata.combining(c))
    # Signs at a word's end are punctuation, not letters.
    words = (w.rstrip("!|$@").lstrip("|").translate(_LETTERS) for w in text.split())
    return " " + " ".join("".join([c if c.isalnum() else " " for c in w]) if not w.isalnum() else w for w in words) + " "


def lexicon(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id") -> dict[str, float]:
    """Terms (folded words) and weights: the log odds of a toxic document given the
    term, over those without it.

    ``labels`` has ``key`` and ``toxic`` (0 or 1; others are ignored). Words are
    counted once per document. The number of labelled documents bounds the lexicon; without
    toxic ones it is empty.
    """
    chosen = labels.select(F.col(key).alias("k"), "toxic").where("toxic in (0, 1) and k is not null") \
        .orderBy(F.xxhash64("k"), "k", "toxic").limit(LABELLED_ROWS)

    @F.pandas_udf("array<string>")
    def words(texts: pd.Series) -> pd.Series:
        return pd.Series([sorted(set(folded(t or "").split())) for t in texts], dtype=object)

    rows = docs.select(F.col(key).alias("k"), F.col(text).alias("t")).join(F.broadcast(chosen), "k")
    uses = rows.select("toxic", F.explode(words("t")).alias("term")).groupBy("term") \
        .agg(F.sum("toxic").alias("bad"), F.count("*").alias("n")) \
        .where((F.col("bad") >= LEAST_DOCS) & (F.col("bad") >= LEAST_SHARE * (F.col("n") + 1)) & (F.length("term") > 2))
    top = uses.orderBy(F.desc("bad"), "term").collect()
    return {r["term"]: math.log((r["bad"] + 0.5) / (r["n"] - r["bad"] + 0.5)) + 1 for r in top}


class Matcher:
    """Finds a lexicon's terms as whole words, outside exception phrases."""

    def __init__(self, terms: dict[str, float], exceptions: tuple[str, ...] = EXCEPTIONS):
        self.automaton = ahocorasick.Automaton()
        for phrase in exceptions:
            self.automaton.add_word(folded(phrase), (len(folded(phrase)), None))
        for term, weight in terms.items():
            if folded(term) not in self.automaton:
                self.automaton.add_word(f" {term} ", (len(term) + 2, weight))
        self.automaton.make_automaton()

    def density(self, text: str) -> float:
        """The weights found over the logarithm of the number of words; 0 for no words."""
        plain = folded(text)
        if not len(self.automaton):
            return 0.0
        found = [(end - size + 1, end, weight) for end, (size, weight) in self.automaton.iter(plain)]
        excused = [(a, b) for a, b, weight in found if weight is None]
        total = sum(w for a, b, w in found if w is not None and not any(x <= a and b <= y for x, y in excused))
        return total / math.log2(2 + plain.count(" "))


def logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2, steps: int = 50) -> tuple[float, float]:
    """Slope and offset of a logistic curve by Newton's method."""
    design, w = np.column_stack([x, np.ones(len(x))]), np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        w = w + np.linalg.solve((design.T * (p * (1 - p))) @ design + ridge * np.eye(2), design.T @ (y - p) - ridge * w)
    return float(w[0]), float(w[1])


def with_toxicity(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id",
                  exceptions: tuple[str, ...] = EXCEPTIONS, into: str = "toxicity") -> DataFrame:
    """``docs`` with ``into``, from 0 to 1, learned from ``labels``. Null and empty texts
    score as texts without any term. Without labels of both kinds every score is 0."""
    matcher_terms = lexicon(docs, labels, text, key)

    def density(column: str):
        @F.pandas_udf("double")
        def each(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            matcher = Matcher(matcher_terms, exceptions)
            for texts in batches:
                yield pd.Series([matcher.density(t or "") for t in texts], dtype="float64")

        return each(F.col(column))

    chosen = labels.select(F.col(key).alias("k"), "toxic").where("toxic in (0, 1) and k is not null") \
        .orderBy(F.xxhash64("k"), "k", "toxic").limit(LABELLED_ROWS)
    known = docs.select(F.col(key).alias("k"), F.col(text).alias("t")).join(F.broadcast(chosen), "k") \
        .select(density("t").alias("x"), "toxic").toPandas()
    if known["toxic"].nunique() < 2:
        return docs.withColumn(into, F.lit(0.0))
    slope, offset = logistic(known["x"].to_numpy(), known["toxic"].to_numpy(dtype="float64"))
    return docs.withColumn(into, 1 / (1 + F.exp(-(slope * density(text) + offset))))
