"""Resampling, phrase mining and byte-level BPE against plain statements of their rules.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken

from marketlens.llm import bpe, phrases, queries, resampling
from marketlens.llm.tokens import SPLIT

SCHEMA = "doc_id long, text string, lang string, score int, key string, n long, group string"
FOLD = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def make(spark, rows):
    """Documents with extra columns that share names with results and helpers."""
    return spark.createDataFrame([(*r, 1, "x", 2, "y") for r in rows], SCHEMA)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdeé日", k=rng.randint(1, 4))) for _ in range(60)] + ["New", "York", "it's", "a1"]
    text = [" ".join("New York" if rng.random() < 0.1 else rng.choice(words) + rng.choice(["", "", "", ",", ".\n", "\t"])
                     for _ in range(rng.randint(1, 120))) for _ in range(70)]
    text += ["", " \n", "one", "a b", "Zwölf  Boxkämpfer jagen \U0001f600", "same phrase again " * 3000, text[0], text[0]]
    out = [(i, t, ["en", "de", None][i % 3]) for i, t in enumerate(text)]
    return out + [(500, None, "en"), (3, text[3], "en"), (None, text[4], None), (501, "x" * 40_000, "und")]


def test_resampling_equals_brute_force(spark, rows):
    target = [text for _, text, _ in rows[:9]]
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    def features(text):
        found = word.findall((text or "").translate(FOLD))
        return len(found), [zlib.crc32(" ".join(found[i:i + k]).encode()) % 10_000
                            for k in (1, 2, 3) for i in range(len(found) - k + 1)]

    s = Counter(b for _, text, _ in rows for b in features(text)[1])
    t = Counter(b for text in target for b in features(text)[1])
    s_all, t_all = sum(s.values()) + 10_000, sum(t.values()) + 10_000
    scored = []
    for key, text, _ in rows:
        n, found = features(text)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * s_all / ((s[b] + 1) * t_all))) for b in found)
        digest = hashlib.sha256(f"42:{'' if key is None else key}".encode()).hexdigest()
        noise = math.floor(-1000 * math.log(-math.log((int(digest[:8], 16) + 0.5) / 4294967296)))
        scored.append((n < 20, -weight - noise, key is None, key or 0, len(found), weight))
    drawn = sum(not r[0] for r in scored) * 20 // 100
    want = Counter((None if none else key, n, weight, -low, i + 1 if i < drawn else None)
                   for i, (_, low, none, key, n, weight) in enumerate(sorted(scored)))
    got = resampling.resample(make(spark, rows), make(spark, [(0, t, "en") for t in target]), percent=20)
    assert Counter(tuple(r) for r in got.drop("n_words").collect()) == want
    assert resampling.resample(make(spark, []), make(spark, [])).count() == 0


def brute_collocations(rows, least, top):
    """Every run of words is counted and every rule applied to the full lists."""
    f, n, out = defaultdict(Counter), Counter(), set()
    for _, text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(FOLD)):
            found = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(found)
            for k in range(1, 6):
                f[lang or "und"].update(tuple(found[i:i + k]) for i in range(len(found) - k + 1))
    for lang, counts in f.items():
        frequent = {p: a for p, a in counts.items() if a >= least and len(p) > 1}
        inside = {p[i:i + k] for p, a in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                  if a >= counts[p[i:i + k]]}
        ranked = []
        for p in frequent.keys() - inside:
            score, k = min((1000 * counts[p] * n[lang] // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -counts[p], " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        out |= {(lang, i + 1, p.decode(), -a, left, right, n[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:top])}
    return out


@pytest.mark.parametrize("least, top", [(3, 50), (8, 2000)])
def test_collocations_equal_brute_force(spark, rows, least, top):
    got = phrases.collocations(make(spark, rows), least=least, top=top).collect()
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == brute_collocations(rows, least, top)


def test_phrases_that_the_sample_misses_are_found(spark, monkeypatch):
    """With a sample that proposes nothing, phrases of every length are left to the pass after the first count."""
    monkeypatch.setattr(phrases, "SAMPLE_CAUTION", 1000)
    rows = [(i, "one two three four five six", "en") for i in range(12)] + [(99, "two three", "en")]
    got = {tuple(r) for r in phrases.collocations(make(spark, rows), least=10).collect()}
    assert got == brute_collocations(rows, 10, 2000)
    assert max(len(r[2].split()) for r in got) == 5


def test_one_more_pass_finds_missed_phrases_of_any_length(spark, monkeypatch):
    monkeypatch.setattr(phrases, "SAMPLE_CAUTION", 1000)
    passes, count = [], phrases._count
    monkeypatch.setattr(phrases, "_count", lambda *given: passes.append(given) or count(*given))
    rows = [(i, "one two three four five six", "en") for i in range(12)]
    found = {r.phrase: r.n for r in phrases.frequent_phrases(make(spark, rows), least=10).collect()}
    assert len(found) == 1 + 6 + 5 + 4 + 3 + 2 and found.pop("") == 72 and set(found.values()) == {12}
    assert len(passes) == 3  # the sample, the first count and the one for what it missed


def test_no_phrases_in_an_empty_table(spark):
    assert phrases.collocations(make(spark, [])).count() == 0


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def test_ids_equal_the_encoder_library(spark, rows, ranks):
    library = tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(5)
    odd = ["".join(rng.choices("ab cdé'sñ\n\t 123.,日本\U0001f600-_\0", k=rng.randint(0, 60))) for _ in range(2000)]
    rows = rows + [(1000 + i, t, None) for i, t in enumerate([*odd, "<|endoftext|>", "ab" * 30_000, "-" * 999])]
    got = bpe.decode(bpe.encode(make(spark, rows))).collect()
    assert Counter((r.doc_id, tuple(r.ids), bytes(r.decoded)) for r in got) == Counter(
        (key, tuple(library.encode_ordinary(text or "")), (text or "").encode()) for key, text, _ in rows)
    assert bpe.encode(make(spark, [])).count() == 0


def test_perfect_hash_knows_its_vocabulary_only(ranks):
    table = bpe.PerfectHash(ranks)
    assert sorted(table.id.tolist()) == sorted(ranks.values())
    rng = random.Random(2)
    tokens = list(ranks)[:9000] + [bytes(rng.choices(range(97, 105), k=rng.randint(1, 20))) for _ in range(9000)]
    end = np.cumsum([len(t) for t in tokens])
    found = table.find(np.frombuffer(b"".join(tokens), np.uint8), np.append(0, end[:-1]), end)
    assert found.tolist() == [ranks.get(t, -1) for t in tokens]


def test_encoding_query_gives_digests(spark, rows, ranks, tmp_path):
    make(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    library = tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    ids = {(key, text): library.encode_ordinary(text or "") for key, text, _ in rows}
    want = Counter((key, len(i), hashlib.sha256(",".join(map(str, i)).encode()).hexdigest(),
                    hashlib.sha256((text or "").encode()).hexdigest()) for key, text, _ in rows for i in [ids[key, text]])
    assert Counter(tuple(r) for r in queries.encoded_documents(spark, str(tmp_path)).collect()) == want
