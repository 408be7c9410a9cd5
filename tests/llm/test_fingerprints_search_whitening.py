"""Fingerprint groups, ranked search and whitening against plain versions. All texts are made up for the tests."""

import math
import random
import re

import numpy as np
from pyspark.sql import functions as F

from tablewash.llm import fingerprints, whitening
from tablewash.llm.fingerprints import near_documents, near_prints
from tablewash.llm.ranked_search import best_documents
from tablewash.llm.whitening import whiten

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
A_TO_Z = {c: c + 32 for c in range(65, 91)}


def groups_of(links, nodes):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def made_up_texts(rng, count=60):
    words = [f"w{i}" for i in range(400)] + ["Ärger", "ÉTÉ", "x-y", "12"]
    texts = ["", None, "one", "One", "two words", " \t\n", "Long " * 30_000, "café noir \x1f end", "a b c", "A  b\nC"]
    for _ in range(count):
        base = [rng.choice(words) for _ in range(rng.choice([5, 60, 300]))]
        texts.append(" ".join(base))
        for _ in range(rng.choice([0, 1, 4])):
            copy = list(base)
            copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    return texts


def test_near_documents_equal_comparing_all_pairs(spark):
    rng = random.Random(3)
    texts = made_up_texts(rng)
    ids = rng.sample(range(10_000), len(texts))
    docs = spark.createDataFrame([(i, t, "x") for i, t in zip(ids, texts, strict=True)], "doc_id bigint, text string, print string")
    shingles = []
    for i, text in zip(ids, texts, strict=True):
        words = WORD.findall((text or "").translate(A_TO_Z))
        shingles += [(i, " ".join(words[k : k + 3])) for k in range(max(1, len(words) - 2))] if words else []
    bits = [F.sum(F.shiftrightunsigned("h", k).bitwiseAND(F.lit(1))).alias(f"b{k}") for k in range(64)]
    hashed = spark.createDataFrame(shingles, "id bigint, s string").select("id", F.xxhash64("s").alias("h"))  # the same hash, from Spark
    expected = dict.fromkeys(ids, 0)
    for row in hashed.groupBy("id").agg(F.count("*").alias("n"), *bits).collect():
        expected[row["id"]] = sum(1 << k for k in range(64) if 2 * row[f"b{k}"] > row["n"])
    links = [(a, b) for a in ids for b in ids if a < b and (expected[a] ^ expected[b]).bit_count() <= 3]
    groups = groups_of(links, ids)
    assert len(set(groups.values())) < len(ids) - 10
    found = near_documents(docs).collect()
    assert sorted(map(tuple, found)) == sorted((i, f"{expected[i]:016x}", groups[i]) for i in ids)


def test_dense_and_split_cells_keep_their_groups(spark):
    rng = np.random.default_rng(4)
    flips = np.packbits(rng.random((900, 64)) < 0.05, axis=1).view(">u8")[:, 0].astype(np.uint64)
    prints = np.unique(np.concatenate((np.uint64(0xF0F0_1234_5678_9ABC) ^ flips, rng.integers(0, 1 << 63, 300, dtype=np.uint64))))
    near = np.argwhere(np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 3)
    signed = prints.view(np.int64).tolist()
    expected = groups_of([(signed[a], signed[b]) for a, b in near if a < b], signed)
    table = spark.createDataFrame([(p,) for p in signed], "print bigint")
    for part in (fingerprints.PART_PRINTS, 100):
        links = [tuple(row) for row in near_prints(table, part_prints=part).collect()]
        assert groups_of(links, signed) == expected
        assert len(links) < 30 * len(signed)


def test_near_documents_of_odd_tables(spark):
    docs = spark.createDataFrame([(None, "same text here"), (5, "same text here"), (5, "SAME text here"), (2, None), (None, "all alone in this table")], "doc_id bigint, text string")
    found = sorted((str(r.doc_id), r.component_id or -1) for r in near_documents(docs).collect())
    assert found == [("2", 2), ("5", 5), ("5", 5), ("None", -1), ("None", 5)]
    assert near_documents(docs.limit(0)).count() == 0


def plain_ranking(docs, items, top):
    texts = {i: TERM.findall((t or "").translate(A_TO_Z)) for i, t in docs}
    texts = {i: words for i, words in texts.items() if words}
    n_docs, n_words = len(texts), sum(map(len, texts.values()))
    rows = []
    for item, text in items:
        terms = set(TERM.findall((text or "").translate(A_TO_Z)))
        weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in set(w) for w in texts.values()) + 1))) for t in terms}
        scores = []
        for i, words in texts.items():
            m = 50 + 50 * len(words) * n_docs // n_words
            scores.append((-sum(weight[t] * (10**9 * words.count(t) // (1000 * words.count(t) + 20 * m)) for t in terms if t in words), i))
        rows += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(s for s in scores if s[0] < 0)[:top], 1)]
    return rows


def test_best_documents_equal_scoring_all(spark, monkeypatch):
    rng = random.Random(8)
    texts = made_up_texts(rng)
    docs = list(enumerate(texts)) + [(10_000 + k, texts[20]) for k in range(30)]  # ties
    items = [(k, " ".join(rng.choice(texts[10:]).split()[: rng.choice([3, 20, 80])])) for k in range(12)] + [(50, None), (51, "nowhere-to-be-found"), (52, "")]
    table = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id bigint, text string, n string").repartition(3)
    queries = spark.createDataFrame(items, "item_id bigint, text string")
    monkeypatch.setattr("tablewash.llm.ranked_search.BUCKET", 16)
    for top in (5, 50):
        expected = plain_ranking(docs, items, top)
        assert sorted(map(tuple, best_documents(table, queries, top=top).collect())) == expected
    assert sorted(map(tuple, best_documents(table, queries, top=5, block_bytes=300).collect())) == plain_ranking(docs, items, 5)


def test_best_documents_of_odd_tables(spark):
    docs = spark.createDataFrame([(None, "red apple"), (1, "red apple"), (1, "red apple"), (2, None), (3, "green pear")], "doc_id bigint, text string")
    queries = spark.createDataFrame([(None, "apple"), (7, "pear"), (7, "green")], "item_id bigint, text string")
    found = [(r.item_id, r.rank, r.doc_id) for r in best_documents(docs, queries).collect()]
    assert sorted(found, key=str) == [(7, 1, 3), (None, 1, 1), (None, 2, 1)]
    assert best_documents(docs.limit(0), queries).count() == 0
    assert best_documents(docs, queries.limit(0)).count() == 0


def test_whitening_equals_an_eigenvalue_decomposition(spark):
    rng = np.random.default_rng(2)
    spreads = {"falling": np.linspace(3, 0.2, 20), "equal": np.array([2.0] * 6 + [1.0] * 14), "few": np.array([3.0, 2.0] + [0.0] * 18)}
    for spread in spreads.values():
        vectors = (rng.normal(size=(400, 20)) * spread + 0.3).astype(np.float32)
        vectors = np.concatenate((vectors, vectors[:50]))  # repeats count once
        table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<float>, n int").repartition(3)
        x = np.floor(vectors.astype(float) * 256).astype(np.int64)
        distinct = np.unique(x, axis=0)
        n, total = len(distinct), distinct.sum(axis=0)
        covariance = np.cov(distinct.T, bias=True)
        values, axes = np.linalg.eigh(covariance)
        values, axes = values[::-1], axes[:, ::-1]
        rows = whiten(table).collect()
        count = min(4, int((values > 1e-9).sum()))
        assert len(rows) == count * len(vectors) and {r.n for r in rows} == {n}
        found = np.zeros((len(vectors), count))
        for r in rows:
            found[r.vec_id, r.component - 1] = r.whitened
            assert abs(r.explained - values[r.component - 1] / np.trace(covariance)) < 1e-9 and r.identity_error < 1e-9
            assert int(r.deviation) == int(((n * x[r.vec_id] - total) ** 2).sum())
        centred = x - total / n
        if values[3] - values[4] > 1e-6 * values[0]:
            plain = centred @ axes[:, :count] / np.sqrt(values[:count])
            assert np.allclose(np.abs(found), np.abs(plain), atol=1e-6)
        else:  # any directions of the shared variance will do
            directions = np.linalg.lstsq(centred, found * np.sqrt(values[:count]), rcond=None)[0]
            assert np.allclose(covariance @ directions, directions * values[:count], atol=1e-6 * values[0])


def test_whitening_of_odd_tables(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 2.0]), (2, [2.0, 2.5]), (None, [2.0, 2.5]), (4, None), (5, [nan, 1.0]), (6, [None, 1.0]), (7, [inf, 0.0]), (8, [1.0]), (9, [])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    assert sorted((str(r.vec_id), r.component, r.n) for r in whiten(table).collect()) == [("1", 1, 2), ("2", 1, 2), ("None", 1, 2)]
    assert whiten(table.where("vec_id = 1")).count() == 0
    assert whiten(table.limit(0)).count() == 0
    large = whitening._deviations(np.array([[1 << 38, -3]]), 1 << 20, np.array([5, 7]))
    assert int(large[0].as_py()) == ((1 << 58) - 5) ** 2 + (-3 * (1 << 20) - 7) ** 2
