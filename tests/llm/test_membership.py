"""Marking rows that a list may name."""

from pyspark.sql import functions as F

from marketlens.llm.membership import mark_listed


def test_no_listed_row_is_missed_and_few_others_are_marked(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") > 0, F.col("id")).alias("id"), (F.col("id") * 7).alias("text"))
    listed = rows.where("id is null or id % 10 = 0")
    marked = mark_listed(rows, listed.union(listed), ["id", "text"]).cache()
    assert marked.columns == ["id", "text", "may_be_listed"] and marked.count() == 20_000
    assert marked.where("(id is null or id % 10 = 0) and not may_be_listed").isEmpty()
    assert marked.where("id % 10 != 0 and may_be_listed").count() < 50
    assert mark_listed(rows, listed.limit(0), ["id", "text"]).where("may_be_listed").isEmpty()
