"""Queries over a folder of text tables, one per operator."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderscope.llm import (bpe, html_text, importance, lexical_search, mixing, near_duplicates, passages, quality, repeated_text, shared,
                            token_counts, top_k, toxicity, warc)

VOCABULARY = "byte_bpe_50k.json"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality facts and verdict of every document, against those labelled good."""
    trusted = _table(spark, folder, "labels").where("quality = 1")
    return quality.with_quality(_table(spark, folder, "documents").select("doc_id", "text"), trusted) \
        .select("doc_id", "quality.*")


def token_ids(spark: SparkSession, folder: str, vocabulary: str = VOCABULARY) -> DataFrame:
    """Token counts and digests of every document's ids and of the text decoded from
    them. ``vocabulary`` is a file in the folder that ``TOKENIZER_DIR`` names."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], vocabulary)
    ids = bpe.encoded(_table(spark, folder, "documents").select("doc_id", "text"), file).drop("text")
    return bpe.decoded(ids, file).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    rows = mixing.sized(_table(spark, folder, "documents").select("doc_id", "source", "text")).drop("text")
    return mixing.with_shares(shared.stored(rows)).select("doc_id", "source", "size", "mix.*")


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return html_text.with_main_text(_table(spark, folder, "pages").select("page_id", "url", "html")) \
        .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written as web archives and read back."""
    return warc.read_archives(warc.write_archives(_table(spark, folder, "pages"))).drop("payload")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document. A third of the ids, by hash, is held out
    from learning, so that the scores can be judged on it."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = _table(spark, folder, "labels").where(~held_out)
    return toxicity.with_toxicity(_table(spark, folder, "documents").select("doc_id", "text"), labels, into="score") \
        .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every vector whose id is divisible by 20, the 20 others with the largest
    inner product, on a grid of 64 steps per unit."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", F.transform(
        "embedding", lambda x: F.when(~F.isnan(x) & (F.abs(x) < float("inf")), F.floor(64 * x.cast("double")).cast("double"))).alias("vector"))
    return top_k.top_k(vectors.where("vec_id % 20 = 0"), vectors, 20)


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that earlier documents hold."""
    return repeated_text.without_repeats(_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def near_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Earlier documents that each document nearly repeats a passage of, and how many of its
    words lie in such passages."""
    return passages.with_near_passages(_table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "passages.*")


def importance_draw(spark: SparkSession, folder: str) -> DataFrame:
    """Five in a hundred documents, drawn by their likeness to the benchmark texts, among
    the weights and scores of all documents."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    rows = importance.weighted(docs, _table(spark, folder, "benchmark")).drop("text")
    return importance.with_draw(rows).select("doc_id", "importance.n_features", "importance.weight", "draw.*")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best, by shared terms."""
    return lexical_search.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_tokens(spark: SparkSession, folder: str, vocabulary: str = VOCABULARY, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether its tokens exceed ``limit``.
    ``vocabulary`` is a file in the folder that ``TOKENIZER_DIR`` names."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return token_counts.with_token_count(docs, os.path.join(os.environ["TOKENIZER_DIR"], vocabulary)).select(
        "doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"), "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
