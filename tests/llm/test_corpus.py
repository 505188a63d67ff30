"""Corpus operators against brute force, exact round trips and held-out accuracy, with odd rows throughout.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import tempfile
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm import (jaccard, language, mixing, neighbours, packing, quality, secretscan, sharding,
                            substrings, tokens, trainingorder)

SCHEMA = "doc_id long, text string, lang string, source string, size int, shard string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def make(spark, rows):
    """Documents with two extra columns that share names with results."""
    return spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdefghij", k=rng.randint(1, 6))) for _ in range(400)]
    text = [" ".join(rng.choices(vocabulary, k=rng.randint(30, 160))) for _ in range(60)]
    shared = " ".join(rng.choices(vocabulary, k=45))
    near = [" ".join("other" if rng.random() < 0.02 else w for w in text[0].split()) for _ in range(12)]
    text += [f"{t}\n{shared} {t[:40]}" for t in text[:8]] + near + [text[1]] * 9 + ["be " * 400, "", " \t\n", "one", "One two"]
    out = [(i, t, ["en", "de", None][i % 3], ["a", "b", None][i % 3]) for i, t in enumerate(text)]
    return out + [(900, None, "en", "a"), (901, "x" * 50_000, None, "c"), (5, text[5], "en", "a"),
                  (None, text[7], "en", "b"), (902, text[3].upper(), "de", "b")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return make(spark, rows).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return make(spark, [])


def test_repeats_equal_brute_force(docs, rows, nothing):
    seen, want = {}, {}
    for i, text in sorted({(10**6 if r[0] is None else r[0], r[1]) for r in rows}, key=lambda r: r[0]):
        words, gone = WORD.findall(text or ""), set()
        for p in range(len(words) - 19):
            if seen.setdefault(tuple(words[p:p + 20]), (i, p)) != (i, p):
                gone.update(range(p, p + 20))
        want[i] = (len(words), len(gone), " ".join(w for n, w in enumerate(words) if n not in gone))
    for r in substrings.remove_repeats(docs).collect():
        got = (r.n_words, sum(s.end - s.start for s in r.removed), r.kept_text)
        assert got == want[10**6 if r.doc_id is None else r.doc_id]
    assert substrings.remove_repeats(nothing).count() == 0


@pytest.mark.parametrize("k, percent", [(3, 90), (5, 80)])
def test_near_copies_equal_brute_force(docs, rows, nothing, k, percent):
    def shingles(text):
        w = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        return frozenset(tuple(w[i:i + k]) for i in range(max(1, len(w) - k + 1))) if w else frozenset()

    sets = [(r[0], shingles(r[1])) for r in rows]
    group = list(range(len(sets)))
    for i, (_, a) in enumerate(sets):
        for j, (_, b) in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    low = {g: min((s[0] for s, h in zip(sets, group) if h == g and s[0] is not None), default=None) for g in group}
    want = sorted(((s[0], len(s[1]), low[g]) for s, g in zip(sets, group)), key=str)
    got = jaccard.near_copies(docs, k, percent).select("doc_id", "n_shingles", "component_id").collect()
    assert sorted(map(tuple, got), key=str) == want
    assert jaccard.near_copies(nothing).count() == 0


def test_texts_move_instead_of_their_larger_token_sets(spark):
    texts = spark.createDataFrame([(1, "a b c d"), (1, "a b c d"), (2, "e f g")], "node long, text string")
    sets = jaccard.token_sets(texts, 2, 3)
    assert sorted(len(r.tokens) for r in sets.collect()) == [2, 3]
    plan = sets._jdf.queryExecution().executedPlan().toString()
    assert plan.index("MapInArrow") < plan.index("Exchange hashpartitioning(node")


def test_neighbours_reach_recall_and_skip_odd_vectors(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3000, 16))
    vectors[100:160] = vectors[100]  # copies tie, and the smaller id wins
    table = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [None] * 16), (None, [1.0] * 16)]
    df = spark.createDataFrame(table + odd, "vec_id long, embedding array<double>")
    found = {}
    for r in neighbours.nearest(df, F.col("vec_id") % 20 == 0, k=10, leaf_rows=200).orderBy("rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    hits = 0
    for q in range(0, 3000, 20):
        score = vectors @ vectors[q]
        score[q] = -np.inf
        hits += len(set(np.lexsort((np.arange(3000), -score.round(9)))[:10]) & set(found[q]))
    assert len(found) == 150 and hits >= 0.9 * 1500
    assert neighbours.nearest(df.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_packing_covers_every_token_once(docs, rows, nothing):
    got = packing.pack(docs, length=128).collect()
    encoder = tokens.Encoder(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    want = {}
    for i, text, *_ in rows:
        ids = encoder.encode(text or "") + (1).to_bytes(4, "little")
        for at in range(0, len(ids), 512):
            part = (i, at // 4, zlib.crc32(ids[at:at + 512]))
            want[part] = want.get(part, 0) + 1
    for r in got:
        want[r.doc_id, r.start, r.ids_crc32] -= 1
    assert not any(want.values())
    ends = {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 128 and sum(sorted(ends.values())[:2]) > 128  # no two sequences could be one
    assert packing.pack(nothing).count() == 0


def test_segment_tree_finds_the_tightest_window():
    rng = np.random.default_rng(5)
    lengths = np.sort(rng.integers(1, 101, size=500))[::-1]
    rooms, want = [], []
    for n in lengths:
        fitting = [r for r in rooms if r >= n]
        want.append(100 - min(fitting) if fitting else 0)
        if fitting:
            rooms.remove(min(fitting))
        rooms.append((min(fitting) if fitting else 100) - n)
    assert packing.best_fit(lengths, 100)[1].tolist() == want


def test_word_cache_encodes_like_the_tokenizer_library():
    from tokenizers import Tokenizer

    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    library, own = Tokenizer.from_file(path), tokens.Encoder(path)
    for text in ("It's a  test.\n\n Two   gaps \t end ", "é ñ ß 数字 12 3a", " lead", "nul\0 in it", "x  y"):
        assert np.frombuffer(own.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_mix_reaches_targets(docs, nothing):
    mixed = mixing.mix_sources(docs).select("doc.source", "size", "source_size", "target", "copies", "taken").collect()
    assert all(0 <= r.copies <= 3 and r.taken == r.copies * r.size for r in mixed)
    sources = {r.source: r for r in mixed}
    assert sum(r.target for r in sources.values()) == pytest.approx(sum(r.source_size for r in sources.values()))
    largest = max(r["size"] for r in mixed)
    for s, r in sources.items():
        assert r.target <= 3 * r.source_size
        assert abs(sum(m.taken for m in mixed if m.source == s) - r.target) <= largest
    assert mixing.mix_sources(nothing).count() == 0


def test_shards_are_contiguous_and_equal(docs, rows, nothing):
    got = sharding.balanced_shards(docs, shards=4).select("doc.text", "size", "shard", "slot").collect()
    assert len(got) == len(rows)
    for k in {r.shard for r in got}:
        assert sorted(r.slot for r in got if r.shard == k) == list(range(sum(r.shard == k for r in got)))
    assert sharding.balanced_shards(nothing).count() == 0


def test_quality_measures_equal_brute_force(docs, rows, nothing):
    def measure(text):
        w, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        at = {}
        for i in range(len(w) - 2):
            at.setdefault(tuple(w[i:i + 3]), []).append(i)
        twice = {i + k for places in at.values() if len(places) > 1 for i in places for k in range(3)}
        return (len(w), sum(map(len, w)), sum(c in quality.SYMBOLS for c in text), len(lines) - len(set(lines)), len(twice))

    want = {(r[0], *measure(r[1] or "")) for r in rows}
    judged = quality.judge(docs).collect()
    assert {tuple(r)[:6] for r in judged} == want
    assert all(not (r.kept and r.base_failed) for r in judged)
    assert quality.judge(nothing).count() == 0


def test_votes_find_the_bad_documents(spark):
    rng = random.Random(1)
    rows = []
    for i in range(300):
        words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 7))) for _ in range(80)]
        rows.append((i, " ".join(w + "###" if i % 10 == 0 else w for w in words), "en", "a"))
    kept = {r.doc_id for r in quality.judge(make(spark, rows)).where("kept").collect()}
    assert kept == {i for i in range(300) if i % 10}


def test_language_held_out_accuracy(spark, nothing):
    rng = random.Random(2)
    parts = {"aa": ["the", "ing", "and", "wh"], "bb": ["ción", "que", "ñor", "los"], "cc": ["sch", "ung", "über", "der"]}
    rows = [(i, " ".join("".join(rng.choices(parts[k], k=2)) for _ in range(20)), k, "s")
            for i in range(600) for k in [rng.choice(list(parts))]] + [(900, None, "aa", "s"), (901, "12 34", None, "s")]
    docs = make(spark, rows)
    model = language.train(docs, F.col("doc_id") % 4 != 0)
    found = {r.doc.doc_id: r for r in language.identify(docs, model).collect()}
    held = [r for r in rows if r[0] % 4 == 0 and r[1] and r[2]]
    assert sum(found[r[0]].lang_pred == r[2] for r in held) >= 0.97 * len(held)
    assert found[900].lang_pred == found[901].lang_pred == "und" and found[900].score == 0
    assert language.train(nothing, F.lit(True)) is None and language.identify(nothing, None).count() == 0


def test_secrets_are_told_from_numbers(spark, nothing):
    # Made-up credentials and card-like numbers.
    rows = []
    for i in range(120):
        key = hashlib.sha1(str(i).encode()).hexdigest()
        rows.append((i, [f"set token = \"{key}\" now", f"card {10**15 + i} paid", "plain words"][i % 3], "en", "a"))
    docs = make(spark, [*rows, (900, None, "en", "a"), (901, "", "en", "a")])
    found = secretscan.scan(docs).collect()
    assert {r.doc_id for r in found if r.is_secret} == set(range(0, 120, 3))
    assert {r.doc_id for r in found if not r.is_secret} == set(range(1, 120, 3))
    assert all(rows[r.doc_id][1][r.start:].startswith(r.value) for r in found)
    assert secretscan.scan(nothing).count() == 0


def test_documents_without_an_id_are_mixed_one_by_one(spark):
    rows = [(None, f"a{i} b c", "en", s) for s in "abc" for i in range(400)]
    for source in mixing.mix_sources(make(spark, rows)).groupBy("doc.source").agg(
            F.sum("taken").alias("taken"), F.first("target").alias("target")).collect():
        assert abs(source.taken - source.target) < 0.1 * source.target


def test_training_order_round_trip(spark, docs, rows, nothing):
    assert sorted(trainingorder.permute(np.arange(1000), 1000, 4)) == list(range(1000))
    path = trainingorder.write_training_order(docs, length=64, stride=10)
    sequences = trainingorder.read_training_order(spark, path).collect()
    assert sorted(r.slot for r in sequences) == list(range(len(sequences)))
    assert all(r.shard == r.slot // 10 and len(r.tokens) == 128 for r in sequences)
    found = {}
    for r in sequences:
        for s in r.spans:
            found.setdefault(s.key, {})[s.start] = r.tokens[2 * s.offset:2 * (s.offset + s.length)]
    encoder = tokens.Encoder(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    for i, text, *_ in rows:
        if i != 5:  # a repeated row is written twice, cut at other places
            ids = np.frombuffer(encoder.encode(text or ""), "<u4").tolist() + [1]
            assert np.frombuffer(b"".join(found[i][k] for k in sorted(found[i])), "<u2").tolist() == ids
    later = trainingorder.read_training_order(spark, path, from_slot=25)
    assert later.count() == len(sequences) - 25
    assert min(r.shard for r in later.select("shard").collect()) == 2
    assert trainingorder.read_training_order(spark, trainingorder.write_training_order(nothing)).count() == 0


def test_pipeline_stages_take_odd_and_empty_tables(spark, rows):
    import corpus_pipeline

    for given in (rows, []):
        folder = tempfile.mkdtemp(prefix="stages-")
        docs = spark.createDataFrame([(*r, len(r[1] or "")) for r in given],
                                     "doc_id long, text string, lang string, source string, n_chars int")
        columns = docs.columns
        for n, (name, stage) in enumerate(corpus_pipeline.STAGES):
            stage(spark, docs, "").write.parquet(f"{folder}/{n}")
            docs = spark.read.parquet(f"{folder}/{n}")
            if n < 4:
                assert docs.columns == columns, name
        assert (docs.count() > 0) == bool(given)


def test_near_copy_stage_keeps_different_texts_without_or_with_shared_ids(spark):
    import corpus_pipeline

    rng = random.Random(4)
    text = [" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(40)) for _ in range(6)]
    given = [(None, text[0]), (None, text[1]), (None, text[1]), (7, text[2]), (7, text[3]), (9, text[4]), (8, text[4]),
             (None, text[4]), (0, text[5]), (None, text[5] + " end")]
    docs = spark.createDataFrame(given, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted(
        [(None, text[0]), (None, text[1]), (7, text[2]), (7, text[3]), (8, text[4]), (0, text[5])], key=str)


def test_language_stage_keeps_documents_if_none_names_its_language(spark):
    import corpus_pipeline

    docs = spark.createDataFrame([(1, "plain words", None), (2, "été", None), (3, "12 34", None), (4, None, None),
                                  (5, "", None)], "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()} == {1, 2}


def test_only_clear_secrets_are_confirmed_without_both_kinds_to_learn_from(spark):
    # Made-up numbers, hashes and credentials.
    digest = hashlib.sha1(b"made up").hexdigest()
    clean = make(spark, [(1, f"card {10**15} paid", "en", "a"), (2, f"commit {digest} merged", "en", "a")])
    assert [r.is_secret for r in secretscan.scan(clean).collect()] == [False, False]
    keys = make(spark, [(1, f"token = {digest}", "en", "a"), (2, f"commit {digest} merged", "en", "a")])
    assert {r.doc_id: r.is_secret for r in secretscan.scan(keys).collect()} == {1: True, 2: False}


def test_a_secret_is_found_at_every_place(spark):
    # Made-up credentials; the first one is named in prose before it is assigned.
    key, other = (hashlib.sha1(x).hexdigest() for x in (b"made up", b"another"))
    text = f"é {key} is old; {10**15} and token = {key}, then {key}"
    found = secretscan.scan(make(spark, [(1, text, "en", "a"), (2, f"see {other}", "en", "a")])).collect()
    want = {(m.start(), m[0]) for m in re.finditer(f"{key}|{10**15}", text)}
    assert {(r.start, r.value) for r in found if r.doc_id == 1} == want and len(found) == len(want) + 1
    assert all(r.is_secret for r in found if r.value == key)
    assert not any(r.is_secret for r in found if r.value == str(10**15))


def test_assigned_and_issued_secrets_of_any_form_are_masked(spark):
    import corpus_pipeline

    # Made-up credentials and card-like numbers.
    secrets = {1: ("password=", "hunter2pass", " then"), 2: ("pwd: ", "P@ssw0rd!2024", ", then"),
               3: ("key ", "AKIA" + "QWERTYUIOPLKJHGF", "."), 4: ('{"password": "', "two words 7", '"}'),
               5: ("?token=", "a&b9", "&user=me"), 6: ("passwd = '", "x\\E1", "' x\\E12"), 7: ("id-", "ASIA" + "Q" * 16, "")}
    plain = {20: f"card {10**15} paid", 21: "The password: required, and no token at all", 22: "a" * 50_000}
    docs = make(spark, [(i, "".join(t), "en", "a") for i, t in secrets.items()] + [(i, t, "en", "a") for i, t in plain.items()])
    found = {(r.doc_id, r.start, r.value) for r in secretscan.scan(docs).where("is_secret").collect()}
    assert found == {(i, len(lead), value) for i, (lead, value, _) in secrets.items()}
    masked = {r.doc_id: r.text for r in corpus_pipeline.mask_secrets(spark, docs, "").collect()}
    assert masked == {i: f"{lead}[secret]{rest}" for i, (lead, _, rest) in secrets.items()} | plain


def test_repeated_keys_take_no_places_of_neighbours(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(60, 8))
    crowd = [(i, (vectors[i] * (1 + n / 100)).tolist()) for i in (0, 1) for n in range(40)]  # other vectors, same key
    table = [(i, v.tolist()) for i, v in enumerate(vectors) for _ in range(2)] + crowd
    df = spark.createDataFrame(table, "vec_id long, embedding array<double>")
    found = {}
    for r in neighbours.nearest(df, F.col("vec_id") < 5, k=20).orderBy("rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    for q in range(5):
        asked = min(v for i, v in table if i == q)
        best = {}
        for i, v in table:
            best[i] = max(best.get(i, -np.inf), float(np.dot(v, asked)))
        assert found[q] == sorted(set(best) - {q}, key=lambda i: -best[i])[:20]


def test_stages_leave_columns_with_helper_names_alone(spark):
    # Made-up documents and a made-up credential.
    import corpus_pipeline

    rows = [(1, "token = ghp_" + "a1B2" * 9, "mine", True, "text", "secret", "doc"), (None, "other words", "b", None, "", "", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _id string, _none boolean, _text string, _secrets string, doc string")
    for stage in (corpus_pipeline.keep_one_of_near_copies, corpus_pipeline.mask_secrets):
        got = stage(spark, docs, "")
        assert got.columns == docs.columns
        assert {(r.doc_id, *r[2:]) for r in got.collect()} == {(r[0], *r[2:]) for r in rows}
