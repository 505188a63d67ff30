"""Language identification by sparse multinomial logistic regression on character n-grams.

Features are hashed runs of two and three lower-cased characters, weighted
by term frequency and inverse document frequency.  Document frequencies
cover every labelled training document.  The weights are learned online by
follow-the-regularised-leader with elastic-net penalties, which keeps most
of them at exactly zero, and the probabilities are then calibrated by one
temperature.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 15
FEATURES = 1 << BITS
PIECE_CHARS = 1 << 18
UNKNOWN = "und"


def char_features(texts: list[str]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Hashed n-grams of whole texts: (first text, row of each n-gram, its feature), a few texts at a time."""
    low = 0
    while low < len(texts):
        high, size, part = low, 0, []
        while high < len(texts) and (not part or size + len(texts[high]) <= PIECE_CHARS):
            part.append(f" {texts[high].lower()} ")
            size += len(part[-1])
            high += 1
        codes = np.frombuffer("".join(part).encode("utf-32-le"), dtype="<u4")
        row = np.repeat(np.arange(len(part), dtype=np.int32), [len(t) for t in part])
        pair = codes[:-1] * np.uint32(0x9E3779B1) + codes[1:]
        triple = pair[:-1] * np.uint32(0x85EBCA6B) + codes[2:]
        rows, features = [], []
        for grams, n in ((pair, 2), (triple, 3)):
            inside = row[:len(grams)] == row[n - 1:]
            grams = (grams ^ (grams >> np.uint32(15))) * np.uint32(0xC2B2AE35)
            rows.append(row[:len(grams)][inside])
            features.append((grams >> np.uint32(32 - BITS)).astype(np.int32)[inside])
        yield low, np.concatenate(rows), np.concatenate(features)
        low = high


@dataclass
class Model:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray  # features x languages
    bias: np.ndarray
    temperature: float = 1.0

    def probabilities(self, texts: list[str]) -> np.ndarray:
        out = np.zeros((len(texts), len(self.languages)))
        table = np.ascontiguousarray((self.idf[:, None] * self.weights).T)
        for low, row, feature in char_features(texts):
            n = np.bincount(row)
            for k, column in enumerate(table):
                out[low:low + len(n), k] = np.bincount(row, column[feature]) / n
        return softmax((out + self.bias) / self.temperature)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """In how many texts each feature occurs, and the number of texts; one text column, nulls left out."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, n = np.zeros(FEATURES, np.int64), 0
        for batch in batches:
            texts = batch[0].to_pylist()
            n += len(texts)
            for _, row, feature in char_features(texts):
                for first in range(0, row.max() + 1, 64):
                    mine = (row >= first) & (row < first + 64) if row.max() >= 64 else slice(None)
                    present = np.zeros((64, FEATURES), bool)
                    present[row[mine] - first, feature[mine]] = True
                    seen += present.sum(axis=0)
        found = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(found, -1)), pa.array(np.append(seen[found], n))],
                                         names=["feature", "n"])

    counts = texts.mapInArrow(count, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n")).toPandas()
    total = int(counts.loc[counts["feature"] == -1, "n"].sum())
    counts = counts[counts["feature"] >= 0]
    df = np.zeros(FEATURES)
    df[counts["feature"]] = counts["n"]
    return df, total


class Examples:
    """Training rows (features, values, class) in the packed form in which they arrive; each is unpacked when read."""

    def __init__(self, rows: pa.Table, order: np.ndarray, idf: np.ndarray, languages: list[str]) -> None:
        self.rows, self.order, self.idf, self.languages = rows, order, idf, languages

    def __len__(self) -> int:
        return len(self.order)

    def __iter__(self) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        lang, found, share = (self.rows[c] for c in ("lang", "found", "share"))
        for i in self.order.tolist():
            features = np.frombuffer(found[i].as_py(), "<u2").astype(np.int64)
            yield (features, np.frombuffer(share[i].as_py(), "<f4") * self.idf[features],
                   self.languages.index(lang[i].as_py()))


def sparse_rows(labelled: DataFrame) -> pa.Table:
    """Features and term frequencies of each text of (language, draw, text), without the texts, in a fixed order."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, share = [], []
            for _, row, feature in char_features(batch[2].to_pylist()):
                both, n = np.unique(row.astype(np.int64) << BITS | feature, return_counts=True)
                ends = np.searchsorted(both >> BITS, np.arange(1, row.max() + 1))
                for f, c in zip(np.split(both & (FEATURES - 1), ends), np.split(n, ends)):
                    found.append(f.astype("<u2").tobytes())
                    share.append((c / c.sum()).astype("<f4").tobytes())
            yield pa.RecordBatch.from_arrays([batch[0], batch[1], pa.array(found, pa.binary()),
                                              pa.array(share, pa.binary())], names=["lang", "draw", "found", "share"])

    rows = labelled.mapInArrow(extract, "lang string, draw double, found binary, share binary").toArrow()
    return rows.sort_by([(c, "ascending") for c in ("draw", "lang", "found")])


def follow_the_regularised_leader(rows: Iterable[tuple[np.ndarray, np.ndarray, int]], classes: int, epochs: int = 3,
                                  alpha: float = 2.0, beta: float = 1.0, l1: float = 1e-4,
                                  l2: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """Weights and biases of a softmax model; a row is (features, values, class)."""
    z, n = np.zeros((FEATURES + 1, classes)), np.zeros((FEATURES + 1, classes))

    def leader(at: np.ndarray) -> np.ndarray:
        pull = z[at]
        return np.where(np.abs(pull) <= l1, 0.0,
                        (np.sign(pull) * l1 - pull) / ((beta + np.sqrt(n[at])) / alpha + l2))

    for _ in range(epochs):
        for features, values, label in rows:
            at, x = np.append(features, FEATURES), np.append(values, 0.1)
            w = leader(at)
            error = softmax(x @ w)
            error[label] -= 1
            gradient = x[:, None] * error
            squares = gradient ** 2
            z[at] += gradient - (np.sqrt(n[at] + squares) - np.sqrt(n[at])) / alpha * w
            n[at] += squares
    w = leader(np.arange(FEATURES + 1))
    return w[:-1], 0.1 * w[-1]


def best_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The temperature that makes held-back labels likeliest, from a fine grid."""
    if not len(labels):
        return 1.0
    grid = np.geomspace(0.05, 20, 121)
    loss = [-np.log(softmax(logits / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in grid]
    return float(grid[int(np.argmin(loss))])


def train(docs: DataFrame, usable: Column, sample_per_language: int = 1500, key: str = "doc_id", text: str = "text",
          lang: str = "lang") -> Model | None:
    """Learns from the documents for which ``usable`` holds and that have a text and a language.

    Document frequencies come from all of them.  The weights are fitted on
    about ``sample_per_language`` documents of each language, drawn by a hash
    of key and text; a fifth of these is kept back to set the temperature.
    None if there is nothing to learn from.
    """
    known = docs.where(usable & docs[text].isNotNull() & docs[lang].isNotNull())
    df, total = document_frequencies(known.select(known[text]))
    if not total:
        return None
    per_language = known.groupBy(known[lang].alias("lang")).count().collect()
    languages = sorted(r["lang"] for r in per_language)
    share = F.create_map(*[F.lit(x) for r in per_language for x in (r["lang"], sample_per_language / r["count"])])
    draw = F.pmod(F.xxhash64(known[key], known[text]), F.lit(1 << 30)) / float(1 << 30)
    sample = sparse_rows(known.select(known[lang].alias("lang"), draw.alias("draw"), known[text].alias("text")).where(
        F.col("draw") < share[F.col("lang")]))
    idf = np.log((1 + total) / (1 + df)) + 0.1
    order = np.random.default_rng(0).permutation(len(sample))
    held, rest = (Examples(sample, part, idf, languages) for part in np.split(order, [len(order) // 5]))
    weights, bias = follow_the_regularised_leader(rest, len(languages))
    logits = np.array([x @ weights[f] + bias for f, x, _ in held]).reshape(len(held), len(languages))
    model = Model(languages, idf.astype(np.float32), weights.astype(np.float32), bias)
    model.temperature = best_temperature(logits, np.array([k for _, _, k in held], int))
    return model


def identify(docs: DataFrame, model: Model | None, text: str = "text") -> DataFrame:
    """Adds the likeliest language of each whole text and its calibrated probability.

    Returns ``doc`` (the input row), ``lang_pred`` and ``score``.  A null
    text, one without letters, and every text if there is no model, get
    ``und`` with score 0.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch[1].to_pylist()]
            lettered = [i for i, t in enumerate(texts) if model and any(c.isalpha() for c in t)]
            found, score = [UNKNOWN] * len(texts), [0.0] * len(texts)
            if lettered:
                p = model.probabilities([texts[i] for i in lettered])
                for i, k, s in zip(lettered, p.argmax(axis=1), p.max(axis=1)):
                    found[i], score[i] = model.languages[k], float(s)
            yield pa.RecordBatch.from_arrays([batch[0], pa.array(found, pa.string()), pa.array(score, pa.float64())],
                                             names=["doc", "lang_pred", "score"])

    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), docs[text].alias("text"))
    schema = rows.select("doc").schema.add("lang_pred", "string").add("score", "double")
    return rows.mapInArrow(predict, schema)
