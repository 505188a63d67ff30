"""Prepares the documents table for training, one written stage after another.

Each stage takes (spark, docs, tables_dir) and works on all that the one
before kept.  All but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import jaccard, language, mixing, packing, secretscan
from marketlens.llm.membership import mark_listed
from marketlens.session import new_run_dir

LEAST_SCORE = 0.3


def whole_rows(docs: DataFrame) -> DataFrame:
    """Each document as one column ``doc``, so that no column of its own can clash with a helper's name."""
    return docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents without letters and those that no learned language fits.

    If no document names its language, there is nothing to learn from, and all with letters stay.
    """
    model = language.train(docs, F.lit(True))
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.identify(docs, model)
    return found.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= LEAST_SCORE)).select("doc.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each class of near copies: that with the smallest id, or any if none has an id.

    Only documents that share a class with another row are looked up; the others stay where they are.
    """
    key = ["_none", "_id", "_text"]  # joins skip nulls, so a missing id has a mark of its own
    folder = new_run_dir(spark, "copy-classes")
    jaccard.near_copies(docs).select(
        F.col("doc_id").isNull().alias("_none"), F.coalesce("doc_id", F.lit(0)).alias("_id"),
        F.col("text_hash").alias("_text"), "class_id").write.parquet(folder)
    found = spark.read.parquet(folder)
    shared = found.groupBy("class_id").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct(*key)).alias("first")).where("n > 1")
    members = found.join(shared, "class_id").select(*key, (F.struct(*key) == F.col("first")).alias("stays")).distinct()
    rows = mark_listed(whole_rows(docs).withColumns({
        "_none": F.col("doc.doc_id").isNull(), "_id": F.coalesce(F.col("doc.doc_id").cast("long"), F.lit(0)),
        "_text": F.xxhash64("doc.text")}), members, key)
    chosen = rows.where("may_be_listed").join(members, key, "left").where(F.coalesce("stays", F.lit(True)))
    return rows.where("not may_be_listed").select("doc").union(chosen.dropDuplicates(key).select("doc")).select("doc.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Masks confirmed secrets in the texts; every document stays."""
    secrets = secretscan.scan(docs).where("is_secret").groupBy(F.col("text_hash").alias("_text")).agg(
        F.collect_set("value").alias("_secrets")).checkpoint()
    rows = mark_listed(whole_rows(docs).withColumn("_text", F.xxhash64("doc.text")), secrets, ["_text"])
    text = F.when(F.col("_secrets").isNull(), F.col("doc.text")).otherwise(
        secretscan.redact(F.col("doc.text"), F.coalesce("_secrets", F.array().cast("array<string>"))))
    masked = rows.where("may_be_listed").join(secrets, "_text", "left").select(
        F.col("doc").withField("text", text).alias("doc"))
    return rows.where("not may_be_listed").select("doc").union(masked).select("doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that sources reach their weights."""
    return mixing.mix_sources(docs).where("copies > 0").withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Places the documents' tokens in sequences of 2048."""
    return packing.pack(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("near copies", keep_one_of_near_copies),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents table; each result is written and read again."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = new_run_dir(spark, "corpus-pipeline")
    for n, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{n}")
        docs = spark.read.parquet(f"{folder}/{n}")
    return docs
