"""Finds the phrases of a corpus whose words belong together, by sampling and an exact check.

Every part of a frequent phrase is frequent itself.  A sample of the
documents therefore proposes phrases, and one pass over all documents counts
these and their border: phrases just outside, whose two longest parts are
both inside.  If none of the border turns out to be frequent, nothing was
missed (Toivonen, VLDB 1996).  Otherwise one more pass counts all that the
new phrases can extend to, at any length, which is little text.

These passes count 64-bit hashes.  A last one counts the frequent phrases by
their text, so a shared hash can't add to a count.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm import wordhash
from marketlens.session import new_run_dir

SAMPLE_SHARE = 4  # one document in four proposes phrases
SAMPLE_CAUTION = 0.4  # at this share of the count expected in the sample
LARGEST_SIEVE = 27  # 2^27 bits, 16 MB
HELD_KEYS = 4_000_000
_U = np.uint64
_BREAK = np.arange(256, dtype=np.uint8)  # phrases end at punctuation and line breaks, which all read as line feeds
_BREAK[list(b".,;:!?\x0b\x0c\r")] = 10


class Sieve:
    """A fixed-size set of hashes: never misses a member, and lets a few others through."""

    def __init__(self, keys: DataFrame) -> None:
        members = keys.count()
        self.size = min(LARGEST_SIEVE, max(16, math.ceil(math.log2(32 * members + 1))))
        place = F.col("key").bitwiseAND((1 << self.size) - 1)
        found = keys.groupBy(F.shiftright(place, 5).cast("int").alias("at")).agg(
            F.bit_or(F.expr("shiftleft(1L, cast(key & 31 as int))")).alias("bits")).toArrow()
        self.bits = np.zeros(1 << self.size - 5, np.uint32)
        self.bits[found["at"].to_numpy()] = found["bits"].to_numpy()

    def has(self, keys: np.ndarray) -> np.ndarray:
        place = keys & _U((1 << self.size) - 1)
        return (self.bits[place >> _U(5)] >> (place & _U(31)).astype(np.uint32) & np.uint32(1)).astype(bool)


class Grams:
    """The runs of one to ``longest`` words of consecutive texts, each within one phrase break and one text."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, groups: np.ndarray, longest: int) -> None:
        self.data, self.longest = _BREAK[data], longest
        self.words = wordhash.words(self.data, offsets, lower=True)
        self.row = np.repeat(np.arange(len(offsets) - 1), np.diff(self.words.first))
        # Rises with every text and every break, so two words with equal values share both.
        self.span = np.cumsum(self.data == 10)[self.words.start] + self.row
        self.group = groups.view(_U)[self.row]

    def keys(self, k: int) -> np.ndarray:
        """Hashes of the k words from each word on, with their text's group."""
        hashes = wordhash.runs(self.words.hash, k)
        return wordhash.mix(hashes ^ self.group[:len(hashes)])

    def whole(self, k: int) -> np.ndarray:
        """Whether the k words from each word on belong together."""
        n = max(0, len(self.span) - k + 1)
        return self.span[:n] == self.span[k - 1:k - 1 + n]

    def candidates(self, known: Sieve | None, counted: Sieve | None) -> Iterator[np.ndarray]:
        """Hashes of all runs whose two longest parts are in ``known``, unless both are in ``counted``.

        Without sieves these are all runs.  A single word has no parts.  With
        ``counted``, a run found here may itself be such a part, so that no
        frequent run is left for another pass.
        """
        inside = {}
        for k in range(1, self.longest + 1):
            keys, wanted = self.keys(k), self.whole(k)
            for sieve, parts in inside.items():
                both = parts[:len(keys)] & parts[1:1 + len(keys)]
                wanted = wanted & (both if sieve is known else ~both)
            for sieve in filter(None, (known, counted)):
                inside[sieve] = sieve.has(keys) & self.whole(k)
            if not counted:
                yield keys[wanted]
            elif k > 1:
                inside[known] |= wanted
                yield keys[wanted]


def _grams(batch: pa.RecordBatch, longest: int) -> Iterator[tuple[int, Grams]]:
    """(index of the first row, runs) of about a megabyte of text at a time."""
    groups = batch["group_hash"].to_numpy()
    for low, data, offsets in wordhash.pieces(batch["text"]):
        yield low, Grams(data, offsets, groups[low:low + len(offsets) - 1], longest)


def _count(texts: DataFrame, longest: int, known: Sieve | None = None, counted: Sieve | None = None) -> DataFrame:
    """How often each run occurs (``key``, ``n``); see :meth:`Grams.candidates` for which."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def sums() -> pa.RecordBatch:
            keys, n = np.unique(np.concatenate(held or [np.empty(0, _U)]), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n, pa.int64())], names=["key", "n"])

        for batch in batches:
            for _, grams in _grams(batch, longest):
                for keys in grams.candidates(known, counted):
                    held.append(keys)
                    size += len(keys)
                if size > HELD_KEYS:
                    yield sums()
                    held, size = [], 0
        yield sums()

    return texts.select("group_hash", "text").mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _texts(batches: Iterator[pa.RecordBatch], longest: int, frequent: Sieve) -> Iterator[pa.RecordBatch]:
    """Text and number of the frequent runs of each piece; all words together count as an empty phrase."""
    for batch in batches:
        for low, grams in _grams(batch, longest):
            lower = grams.data.tobytes().lower()
            start, end = grams.words.start, grams.words.end
            _, first, n = np.unique(grams.group, return_index=True, return_counts=True)
            rows, phrases, counts = [first], [""] * len(first), [n]
            for k in range(1, longest + 1):
                at = np.flatnonzero(grams.whole(k))
                keys = grams.keys(k)[at]
                kept = frequent.has(keys)
                _, first, n = np.unique(keys[kept], return_index=True, return_counts=True)
                first = at[kept][first]
                words = [[lower[i:j] for i, j in zip(start[first + w].tolist(), end[first + w].tolist())] for w in range(k)]
                phrases += map(bytes.decode, map(b" ".join, zip(*words)))
                rows.append(first)
                counts.append(n)
            texts = low + grams.row[np.concatenate(rows)]
            yield pa.RecordBatch.from_arrays(
                [batch["group"].take(pa.array(texts)), pa.array(phrases, pa.string()),
                 pa.array(np.concatenate(counts), pa.int64())], names=["group", "phrase", "n"])


def frequent_phrases(docs: DataFrame, least: int = 100, longest: int = 5, key: str = "doc_id", text: str = "text",
                     group: str = "lang") -> DataFrame:
    """All runs of up to ``longest`` words that occur at least ``least`` times in their group of documents.

    Returns ``group``, ``phrase`` and ``n``.  A group's empty phrase stands
    for all its words.  See :func:`collocations` for what words are.
    """
    spark, work = docs.sparkSession, new_run_dir(docs.sparkSession, "phrases")
    name = F.coalesce(docs[group].cast("string"), F.lit("und"))
    texts = docs.select(name.alias("group"), F.xxhash64(name).alias("group_hash"), docs[text].alias("text"),
                        F.xxhash64(docs[key], docs[text]).alias("draw"))

    def keep(counts: DataFrame, n: float, part: str) -> DataFrame:
        counts.where(F.col("n") >= n).select("key").write.parquet(f"{work}/{part}")
        return spark.read.parquet(f"{work}/{part}")

    sample = texts.where(F.pmod("draw", F.lit(SAMPLE_SHARE)) == 0)
    proposed = keep(_count(sample, longest), max(1.0, SAMPLE_CAUTION * least / SAMPLE_SHARE), "proposed")
    known = Sieve(proposed)
    frequent = keep(_count(texts, longest, known), least, "frequent-0")
    if not frequent.join(proposed, "key", "left_anti").isEmpty():
        more = _count(texts, longest, Sieve(frequent.union(proposed)), known)
        frequent = frequent.union(keep(more, least, "frequent-1")).distinct()
    sieve = Sieve(frequent)
    return texts.select("group", "group_hash", "text").mapInArrow(
        lambda batches: _texts(batches, longest, sieve), "group string, phrase string, n long").groupBy(
        "group", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("phrase") == ""))


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, top: int = 2000, key: str = "doc_id",
                 text: str = "text", group: str = "lang") -> DataFrame:
    """The phrases of each language whose words occur together far more often than apart.

    ASCII letters are folded.  Phrases lie between breaks (``.,;:!?`` and line
    breaks), and words between spaces and tabs.  A phrase has 2 to
    ``longest`` words and occurs ``a >= least`` times, overlaps included.
    Cutting it in two gives parts that occur ``l`` and ``r`` times, and with
    ``n`` words in all the score ``1000 * a * n / (l * r)``, rounded down.  Its
    lowest cut counts, the first of equals.  Phrases that occur only inside
    one longer phrase are left out.

    Returns up to ``top`` rows per language: ``group``, ``rank`` (by score,
    then ``a``, both falling, then the phrase), ``phrase``, ``a``, ``l``,
    ``r``, ``n`` and ``score``.  A null language counts as ``und``, and null
    or empty texts have no words.  Repeated rows count as often as they occur.
    """
    spark, path = docs.sparkSession, f"{new_run_dir(docs.sparkSession, 'collocations')}/frequent"
    frequent_phrases(docs, least, longest, key, text, group).write.parquet(path)
    stored = spark.read.parquet(path)
    total = stored.where(F.col("phrase") == "").select("group", F.col("n").alias("all"))
    frequent = stored.where(F.col("phrase") != "").withColumn("words", F.split("phrase", " "))
    size = F.size("words")

    def part(name: str) -> DataFrame:
        return frequent.select("group", F.col("phrase").alias(f"{name}_part"), F.col("n").alias(name))

    phrases = frequent.where(size >= 2)
    # A phrase inside a longer one with as many occurrences is also inside one a single word longer with as many.
    longer = frequent.where(size >= 3).select("group", "n", F.explode(F.array(
        F.array_join(F.slice("words", F.lit(1), size - 1), " "),
        F.array_join(F.slice("words", F.lit(2), size - 1), " "))).alias("phrase"))
    cuts = phrases.join(longer, ["group", "phrase", "n"], "left_anti").select(
        "group", "phrase", F.col("n").alias("a"), "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).select(
        "group", "phrase", "a", "k", F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("l_part"),
        F.array_join(F.slice("words", F.col("k") + 1, size - F.col("k")), " ").alias("r_part"))

    def exact(name: str) -> str:
        return f"cast({name} as decimal(19, 0))"

    scored = cuts.join(part("l"), ["group", "l_part"]).join(part("r"), ["group", "r_part"]).join(total, "group").withColumn(
        "score", F.expr(f"({exact('a')} * {exact('all')} * 1000) div ({exact('l')} * {exact('r')})"))
    best = scored.groupBy("group", "phrase", "a", F.col("all").alias("n")).agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut")).select(
        "group", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # The best of each share of a language first, so that no task sorts all phrases of a large one.
    share = F.row_number().over(Window.partitionBy("group", F.pmod(F.xxhash64("phrase"), F.lit(256))).orderBy(*order))
    best = best.withColumn("rank", share).where(F.col("rank") <= top)
    return best.withColumn("rank", F.row_number().over(Window.partitionBy("group").orderBy(*order)).cast("long")).where(
        F.col("rank") <= top).select("group", "rank", "phrase", "a", "l", "r", "n", "score")
