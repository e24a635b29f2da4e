"""Text quality: fixed rules, then a likelihood ratio against trusted text.

The ratio compares two multinomials over words and word pairs: one counted over
trusted documents, one over the whole corpus. A document's score is the mean log
ratio of its grams, so long and short texts compare; every document gets a score and
the same threshold decides about each. Grams are told apart by 64-bit hashes, so a
larger corpus does not blur their counts. All of it runs as built-in Spark expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderscope.llm.shared import SPACE, stored

#: Added to every gram's count on both sides.
PRIOR = 20
#: Weights are whole multiples of 1 / UNIT, so sums do not depend on the order of rows.
UNIT = 1 << 32
#: Documents whose mean log ratio is lower are rejected.
THRESHOLD = -0.065
#: The trusted model is counted over at most this many trusted documents.
TRUSTED_ROWS = 10_000


def _with_grams(docs: DataFrame) -> DataFrame:
    """Adds to a column ``t`` of texts its ``words``, their hashes ``one`` and the
    hashes ``two`` of neighbours (the last word's neighbour is the text's end)."""
    words = docs.select("*", F.array_remove(F.split("t", SPACE), "").alias("words"))
    one = words.select("*", F.expr("transform(words, x -> xxhash64(x))").alias("one"))
    return one.select("*", F.expr(
        "zip_with(one, slice(one, 2, size(one)), (x, y) -> xxhash64(x, y))").alias("two"))


#: Words inside three-word windows that occur at least twice in the text, from the
#: windows' hashes ``three``. They are sorted with their positions, so equal ones are
#: neighbours; texts without a repeat skip the sort.
_REPEATED_WORDS = """if(size(array_distinct(three)) = size(three), 0,
    transform(array(sort_array(transform(three, (x, i) -> struct(x as k, i as i)))), s ->
        size(array_distinct(flatten(transform(
            filter(s, (x, j) -> x.k = get(s, j - 1).k or x.k = get(s, j + 1).k),
            x -> array(x.i, x.i + 1, x.i + 2))))))[0])"""

_REPEATED_LINES = """transform(array(filter(split(t, '\n'), x -> x rlike '[^ \t-\r]')),
    l -> size(l) - size(array_distinct(l)))[0]"""


def log_ratios(docs: DataFrame, trusted: DataFrame, text: str = "text", key: str = "doc_id",
               trusted_rows: int = TRUSTED_ROWS) -> tuple[DataFrame, int]:
    """``gram`` and ``weight``, the log of trusted over corpus frequency in ``UNIT``, and
    the weight of those not listed, which the corpus holds once and trusted text never.

    ``trusted`` holds keys of trusted documents. The corpus side counts every
    document; the trusted side at most ``trusted_rows`` of them, chosen by hash,
    which bounds what is broadcast. Corpus counts are scaled to the trusted total and
    both sides get ``PRIOR`` more per gram, so grams with little evidence weigh little.
    Without any trusted document all weights are 0.
    """
    chosen = trusted.select(F.col(key).alias("k")).where("k is not null").distinct() \
        .orderBy(F.xxhash64("k"), "k").limit(trusted_rows).withColumn("trusted", F.lit(1))
    texts = docs.select(F.col(key).alias("k"), F.coalesce(F.col(text), F.lit("")).alias("t")) \
        .join(F.broadcast(chosen), "k", "left").select("t", "trusted")
    size = 2 * F.size(F.array_remove(F.split("t", SPACE), ""))
    total = texts.agg(F.sum(size).alias("n"), F.sum(size * F.col("trusted")).alias("m")).first()
    share = (total["m"] or 0) / (total["n"] or 1)
    weight = f"bigint(round({UNIT} * ln((m + {PRIOR}D) / (n * {share!r}D + {PRIOR}D))))"
    counts = _with_grams(texts).select("trusted", F.explode(F.concat("one", "two")).alias("gram")) \
        .groupBy("gram").agg(F.count("*").alias("n"), F.count("trusted").alias("m"))
    listed = counts.where("n > 1 or m > 0").selectExpr("gram", f"{weight} as weight")
    return stored(listed), round(UNIT * math.log(PRIOR / (share + PRIOR)))


def with_quality(docs: DataFrame, trusted: DataFrame, text: str = "text", key: str = "doc_id",
                 threshold: float = THRESHOLD, into: str = "quality") -> DataFrame:
    """``docs`` with a struct column ``into`` (replaced if it exists):

    * ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
      ``n_dup_lines`` (lines with a word that equal an earlier line),
      ``n_repeat_words`` (words in three-word windows found more than once);
    * ``base_failed``: under 50 words, or over half of them repeated;
    * ``score``: mean log ratio per gram, 0 without words;
    * ``kept``: passed the rules and scores at least ``threshold``.

    A null or empty text has no words and fails. Rows are judged one by one, so
    repeated rows and repeated keys each get their own result.
    """
    weights, unlisted = log_ratios(docs, trusted, text, key)
    # Rows with equal keys and texts have equal scores, so a hash of both names a score.
    t = F.coalesce(F.col(text), F.lit(""))
    named = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != into]).alias("row"), t.alias("t"),
                        F.xxhash64(F.col(key), t).alias("a"), F.xxhash64(t, F.col(key)).alias("b"))
    rows = _with_grams(named)
    scores = rows.select("a", "b", F.explode(F.concat("one", "two")).alias("gram")) \
        .join(weights, "gram", "left").groupBy("a", "b") \
        .agg((F.sum(F.coalesce("weight", F.lit(unlisted))) / F.count("*") / UNIT).alias("score"))
    facts = rows.select(
        "row", "a", "b", "t", "words",
        F.expr("zip_with(two, slice(two, 2, size(two)), (x, y) -> x ^ shiftleft(y, 1))").alias("three"),
    ).select(
        "row", "a", "b",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("t", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.expr(_REPEATED_LINES).cast("long").alias("n_dup_lines"),
        F.expr(_REPEATED_WORDS).cast("long").alias("n_repeat_words"),
    ).join(scores, ["a", "b"], "left").na.fill(0.0, ["score"])
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return facts.select("row.*", F.struct(
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"), "score",
        (~failed & (F.col("score") >= threshold)).alias("kept")).alias(into))
