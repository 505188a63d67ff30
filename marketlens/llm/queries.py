"""Corpus jobs over the ``documents`` and ``embeddings`` tables of a folder.

Each takes (spark, tables_dir) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import (bpe, jaccard, language, mixing, neighbours, packing, phrases, quality, resampling, secretscan,
                            sharding, substrings, trainingorder)


def read(spark: SparkSession, tables_dir: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{table}.parquet")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language per document, learned from three quarters of the labelled ones."""
    docs = read(spark, tables_dir)
    held_out = F.coalesce(F.crc32(docs["doc_id"].cast("string")) % 4 == 2, F.lit(False))
    model = language.train(docs, ~held_out)
    return language.identify(docs.select("doc_id", "text", held_out.alias("held_out")).select(
        F.struct("doc_id", "held_out").alias("row"), "text"), model).select(
        "doc.row.doc_id", "doc.row.held_out", "lang_pred", "score")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Placement of every document's tokens in sequences of 2048."""
    return packing.pack(read(spark, tables_dir))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of sources weighted 1, 2, 3 in turn takes from each document."""
    return mixing.mix_sources(read(spark, tables_dir)).select("doc.doc_id", "size", "source_size", "target", "taken")


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and place of each document in 24 shards of equal bytes."""
    docs = read(spark, tables_dir)
    return sharding.balanced_shards(docs.withColumn("text_crc32", F.crc32(docs["text"].cast("binary")))).select(
        "doc.doc_id", "size", "doc.text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of each document and whether weak supervision keeps it."""
    return quality.judge(read(spark, tables_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        F.col("quality"))


def unrepeated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digest of each document without the 20-word sequences that occur earlier."""
    return substrings.remove_repeats(read(spark, tables_dir)).select(
        "doc_id", "n_words",
        F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]).alias("n_removed"),
        F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def near_copy_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class of each document under links of 90 percent similarity in three-word shingles."""
    return jaccard.near_copies(read(spark, tables_dir), shingle_words=3, percent=90).select(
        "doc_id", "n_shingles", "component_id")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings found for every twentieth one."""
    table = read(spark, tables_dir, "embeddings")
    return neighbours.nearest(table, table["vec_id"] % 20 == 0)


def training_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all documents in training order; returns where each one's tokens lie."""
    path = trainingorder.write_training_order(read(spark, tables_dir))
    return trainingorder.read_training_order(spark, path).select("slot", "shard", F.explode("spans").alias("span")).select(
        F.col("span.key").alias("doc_id"), "span.start", "span.length", "shard", "slot", "span.offset")


def found_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every possible secret in the documents, and whether the forest confirms it."""
    return secretscan.scan(read(spark, tables_dir)).select(
        "doc_id", "start", F.length("value").alias("length"), F.sha2("value", 256).alias("value_sha256"),
        "probability", "is_secret")


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each document resembles the benchmark's texts, and which five percent are drawn for it."""
    return resampling.resample(read(spark, tables_dir), read(spark, tables_dir, "benchmark")).select(
        "doc_id", "n_features", "weight", "score", "rank")


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return phrases.collocations(read(spark, tables_dir)).withColumnRenamed("group", "lang")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the bytes they decode to."""
    return bpe.decode(bpe.encode(read(spark, tables_dir))).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
