"""The operators applied to whole tables: functions of (spark, folder of Parquet tables)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm import byte_pairs, contamination, context_tree, nearest, packing, phrases, repeated_bytes, secrets, sharding, toxicity
from tidepool.llm import near_duplicates as near

RANKS = "byte_bpe_50k.tiktoken"


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents grouped where their three-word shingles are at least 90% alike."""
    return near.near_duplicates(table(spark, sf_dir, "documents"), n_words=3, percent=90)


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: how many secrets of the basic kinds it holds, a fingerprint of their
    places, and the places of all secrets as kind:start:end."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    basic = ("assign", "access", "hex")

    def listed(found):
        return F.array_join(F.transform(found, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    kinds = F.transform("secrets", lambda x: x["kind"])
    counts = [(F.size("secrets") - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in basic]
    return secrets.find_secrets(docs).select(
        "doc_id", *counts, F.sha2(listed(F.filter("secrets", lambda x: x["kind"].isin(*basic))), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"))


def token_digests(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: its number of BPE tokens, and fingerprints of the ids and of the text
    decoded from them."""
    ranks = byte_pairs.read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS))
    encoded = byte_pairs.encode(table(spark, sf_dir, "documents"), ranks)
    return byte_pairs.decode(encoded, ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def benchmark_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where documents hold texts of the benchmark, up to 5% edited."""
    return contamination.contaminated(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A toxicity score for each document, learned without the fifth of the rows that
    ``held_out`` marks."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = table(spark, sf_dir, "documents")
    model = toxicity.fit(docs, table(spark, sf_dir, "labels").where(~held_out))
    return toxicity.score(docs, model).select("doc_id", held_out.alias("held_out"), "score",
                                              (F.col("score") >= 0.5).cast("int").alias("predicted"), "toxic")


def without_repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: the bytes that repeat 100 bytes of an earlier place, in how many runs, and
    a fingerprint of what stays."""
    size = F.aggregate("spans", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return repeated_bytes.remove_repeats(table(spark, sf_dir, "documents"), length=100).select(
        "doc_id", "n_bytes", size.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector, among all vectors."""
    return nearest.nearest(table(spark, sf_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A shard of at most 128 MiB of text for each document."""
    return sharding.assign_shards(table(spark, sf_dir, "documents"), limit=128 << 20)


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """log10 probability of each document by the byte model, and by single-word counts, both
    learned without the fifth of the rows that ``held_out`` marks."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    docs = table(spark, sf_dir, "documents")
    model = context_tree.fit(docs.where(~held_out))
    return context_tree.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score", "n_bytes")


def collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language, of those that occur 100 times."""
    found = phrases.collocations(table(spark, sf_dir, "documents"), least=100, top=2000)
    return found.withColumn("rank", F.col("rank").cast("long"))


def packed_documents(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each document's tokens lie in training sequences of 2,048 tokens."""
    ranks = byte_pairs.read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS))
    return packing.pack(packing.pieces(table(spark, sf_dir, "documents"), ranks, limit=2048), limit=2048)
