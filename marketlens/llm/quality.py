"""Judges document quality by weak supervision instead of all-must-pass rules.

Each rule looks at one measure of a document and votes good, votes bad or
abstains.  Expectation-maximisation over the counts of vote patterns
estimates how often each rule votes either way on good and on bad
documents, without labels.  The posterior probability that a document is
good then replaces the demand that every rule passes.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.session import shared_dir

GAPS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
PLACE_BITS = 26


def _count(text: Column, characters: str) -> Column:
    """Occurrences of ASCII characters in a text."""
    return sum((F.octet_length(text) - F.octet_length(F.replace(text, F.lit(c), F.lit(""))) for c in characters),
               F.lit(0))


def _repeated_words() -> Column:
    """Places of the three-word windows that occur more than once, in order.

    ``sorted`` has each window's hash in its upper bits and its place in the
    lower ``PLACE_BITS``, so equal windows are neighbours.
    """
    place = F.lit((1 << PLACE_BITS) - 1)

    def twins(a: Column, b: Column) -> Column:
        i, j = a.bitwiseAND(place), b.bitwiseAND(place)
        near = F.shiftrightunsigned(a.bitwiseXOR(b), PLACE_BITS) == 0
        return F.when(near & (F.get("windows", i.cast("int")) == F.get("windows", j.cast("int"))), F.array(i, j))

    n = F.size("sorted")
    pairs = F.zip_with(F.slice("sorted", F.lit(1), n - 1), F.slice("sorted", F.lit(2), n), twins)
    return F.sort_array(F.array_distinct(F.flatten(F.filter(pairs, lambda p: p.isNotNull()))))


def measures(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts per document, all from its whole text; a null text counts as empty.

    Columns: the key, n_words, word_chars, n_symbols, n_dup_lines (lines
    with a word that equal an earlier line), n_repeat_words (words in
    three-word windows found twice or more), n_shouts (runs of four
    capitals), n_marks (exclamation and question marks) and n_lines.
    """
    df = docs.select(docs[key].alias(key), F.coalesce(docs[text], F.lit("")).alias("body"))
    inner = F.btrim("body", F.lit(GAPS))
    lines = F.filter(F.split("body", "\n"), lambda x: F.length(F.btrim(x, F.lit(GAPS))) > 0)
    df = df.select(
        key, F.transform(F.filter(F.split(inner, r"[\x20\x09-\x0D]+"), lambda w: w != ""),
                         lambda w: F.xxhash64(w)).alias("words"), lines.alias("lines"),
        (F.length("body") - _count(F.col("body"), GAPS)).cast("long").alias("word_chars"),
        _count(F.col("body"), SYMBOLS).cast("long").alias("n_symbols"),
        _count(F.col("body"), "!?").alias("n_marks"), F.regexp_count("body", F.lit("[A-Z]{4}")).alias("n_shouts"))
    n = F.greatest(F.size("words") - 2, F.lit(0))
    df = df.withColumn("windows", F.zip_with(
        F.zip_with(F.slice("words", F.lit(1), n), F.slice("words", F.lit(2), n), lambda a, b: F.xxhash64(a, b)),
        F.slice("words", F.lit(3), n), lambda a, b: F.xxhash64(a, b)))
    df = df.withColumn("sorted", F.sort_array(F.transform("windows", lambda h, i: F.shiftleft(
        F.shiftright(h, PLACE_BITS), PLACE_BITS).bitwiseOR(i.cast("long")))))
    df = df.withColumn("repeated", F.when(F.size("sorted") > 1, _repeated_words()))
    steps = F.zip_with(F.slice("repeated", F.lit(1), F.size("repeated") - 1),
                       F.slice("repeated", F.lit(2), F.size("repeated")), lambda a, b: F.least(b - a, F.lit(3)))
    return df.select(
        key, F.size("words").cast("long").alias("n_words"), "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size("repeated") > 0, F.aggregate(steps, F.lit(3).cast("long"), lambda a, b: a + b)).otherwise(0)
        .cast("long").alias("n_repeat_words"), "n_shouts", "n_marks", F.size("lines").alias("n_lines"))


def rules() -> dict[str, Column]:
    """Votes by rule name: 1 good, -1 bad, 0 abstains."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    length = F.col("word_chars") / words

    def vote(measure: Column, good: float, bad: float) -> Column:
        return F.when(measure <= good, 1).when(measure > bad, -1).otherwise(0)

    return {
        "symbols": vote(F.col("n_symbols") / words, 0.02, 0.1),
        "repeats": vote(F.col("n_repeat_words") / words, 0.1, 0.35),
        "lines": F.when(F.col("n_dup_lines") == 0, 1).when(
            (F.col("n_dup_lines") >= 3) & (F.col("n_dup_lines") > 0.3 * F.col("n_lines")), -1).otherwise(0),
        "capitals": vote(F.col("n_shouts") / words, 0.05, 0.3),
        "marks": vote(F.col("n_marks") / words, 0.05, 0.3),
        "word_length": F.when(length.between(3, 9), 1).when(length.between(2, 14), 0).otherwise(-1),
    }


def fit_votes(votes: DataFrame, names: list[str], steps: int = 12) -> dict[str, dict[int, float]]:
    """Log-odds of "good" that each vote of each rule adds, by expectation-maximisation.

    ``votes`` has one integer column per rule.  Each step is an aggregation
    over the counts of vote patterns, of which there are at most 3 to the
    power of the rules.  The key "prior" holds the log-odds before any vote.
    """
    spark = votes.sparkSession
    counts = votes.groupBy(*names).agg(F.count(F.lit(1)).alias("n")).collect()  # bounded by the patterns
    # At first any vote for "bad" outweighs all others, so that each symptom finds its place in one bad class.
    odds = {name: {1: 0.3, -1: -6.0} for name in names} | {"prior": {0: 1.0}}
    if not counts:
        return odds
    patterns = spark.createDataFrame(counts).coalesce(1)
    for _ in range(steps):
        good = F.col("n") * posterior(odds, names)
        sums = patterns.withColumn("good", good).agg(
            F.sum("good").alias("good"), F.sum("n").alias("n"),
            *[F.sum(F.when(F.col(name) == v, F.col(c)).otherwise(0)).alias(f"{name}:{v}:{c}")
              for name in names for v in (-1, 1) for c in ("good", "n")]).first()
        ngood, nbad = sums["good"] + 1, sums["n"] - sums["good"] + 1
        odds = {"prior": {0: log(ngood / nbad)}}
        for name in names:
            odds[name] = {v: log((sums[f"{name}:{v}:good"] + 0.5) / (ngood + 0.5) * (nbad + 0.5)
                                  / (sums[f"{name}:{v}:n"] - sums[f"{name}:{v}:good"] + 0.5)) for v in (-1, 1)}
            # A vote for "good" never counts against a document, nor one for "bad" in its favour.
            odds[name][1], odds[name][-1] = max(odds[name][1], 0.0), min(odds[name][-1], 0.0)
    return odds


def posterior(odds: dict[str, dict[int, float]], names: list[str]) -> Column:
    """Probability that a document is good, given its vote columns."""
    total = F.lit(odds["prior"][0])
    for name in names:
        total = total + F.when(F.col(name) == 1, odds[name][1]).when(F.col(name) == -1, odds[name][-1]).otherwise(0.0)
    return 1 / (1 + F.exp(-total))


def judge(docs: DataFrame, key: str = "doc_id", text: str = "text", keep_at: float = 0.5) -> DataFrame:
    """Measures, votes, ``quality`` (posterior) and ``kept`` for each document.

    Documents below ``MIN_WORDS`` words, or with more than
    ``MAX_REPEAT_PERCENT`` percent of their words in repeated windows, fail
    outright (``base_failed``); the votes decide on the rest, and are fitted
    on it.  Null and empty texts fail.  An empty table gives an empty result.
    """
    shared_dir(docs.sparkSession)
    by_rule = rules()
    names = list(by_rule)
    judged = measures(docs, key, text).withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))).withColumns(by_rule).checkpoint()
    odds = fit_votes(judged.where(~F.col("base_failed")), names)
    return judged.withColumn("quality", posterior(odds, names)).withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= keep_at))
