"""Resampling, filter audit and exact vector search against plain versions, on made-up rows."""

from __future__ import annotations

import hashlib
import itertools
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyfold.llm import cover_tree, filter_audit, importance_resampling

_WORDS = ["alpha", "Beta", "été", "中文", "x1", "the", "of", "naïve", "ZOO"]


def _texts(n, seed):
    pick = random.Random(seed)
    texts = [pick.choice([" ", "  ", "-", "\n"]).join(pick.choices(_WORDS, k=pick.randrange(0, 45))) for _ in range(n)]
    return [*texts, None, "", "...", "\x00", texts[0], "word " * 200_000]


def _plain_resampling(docs, target, top, least, ngrams):
    def words(t):
        return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", "".join(c.lower() if c.isascii() else c for c in t or ""))

    def grams(t):
        w = words(t)
        return [crc32(" ".join(w[i:i + n]).encode()) % 10_000 for n in ngrams for i in range(len(w) - n + 1)]

    s, t = (Counter(g for text in texts for g in grams(text)) for texts in ([d for _, d in docs], target))

    def gain(b):
        return math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))

    rows = []
    for i, text in docs:
        weight = sum(map(gain, grams(text)))
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        rows.append((i, len(grams(text)), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), len(words(text))))
    able = sorted((r for r in rows if r[4] >= least), key=lambda r: (-r[3], r[0]))
    places = {r[0]: k for k, r in enumerate(able[:top * len(able) // 100], 1)}
    return sorted((*r[:4], places.get(r[0])) for r in rows)


@pytest.mark.parametrize("ngrams", [(1, 1), (1, 2)])
def test_resampling_equals_a_plain_version(spark, ngrams):
    docs, target = list(enumerate(_texts(80, 1))), ["the of alpha", None, "été Beta-the"]
    df = spark.createDataFrame([(i, t, "kept out") for i, t in docs], "doc_id long, text string, score string").repartition(5)
    got = importance_resampling.resample(df, spark.createDataFrame([(t,) for t in target], "text string"), 30, ngrams=ngrams)
    want = _plain_resampling(docs, target, 30, 20, range(ngrams[0], ngrams[1] + 1))
    assert sorted(map(tuple, got.collect()), key=lambda r: r[0]) == want


def test_resampling_of_empty_tables_and_rows_without_id(spark):
    docs = spark.createDataFrame([(None, "a " * 30), (None, "a " * 30), (1, "b")], "doc_id long, text string")
    target = spark.createDataFrame([], "text string")
    assert importance_resampling.resample(docs.limit(0), target).isEmpty()
    assert sorted(r["rank"] or 0 for r in importance_resampling.resample(docs, target, 100).collect()) == [0, 1, 2]


def _plain_audit(rows, labels):
    fails = {}
    for i, text, _ in rows:
        t = text or ""
        w = [x for x in re.split("[\x20\x09-\x0d]+", t) if x]
        fails[i] = {"A": len(w) < 100, "B": 100 * len(set(w)) < 80 * len(w), "C": 100 * len(re.findall("[A-Z]", t)) > 10 * len(t),
                    "D": bool(re.search("[#$%&*|]", t)), "E": any(j < i and (u or "") == t for j, u, _ in rows)}
    out, removals = {}, Counter()
    for part in {p or "" for _, _, p in rows}:
        own = [i for i, _, p in rows if (p or "") == part]
        for order in map("".join, itertools.permutations("ABCDE")):
            left = set(own)
            for step, f in enumerate(order, 1):
                gone = {i for i in left if fails[i][f]}
                left -= gone
                removals[part, f] += len(gone)
                out[part, order, step] = [
                    len(left), len(gone), sum(fails[i][f] for i in own) - len(gone), sum(fails[i][f] and sum(fails[i].values()) == 1 for i in own),
                    sum(labels.get(i, (0, 0))[0] for i in gone), sum(labels.get(i, (0, 0))[1] for i in gone)]
    return {k: (*v, removals[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def test_filter_audit_equals_running_every_order(spark):
    pick = random.Random(5)
    texts = [None, "", " ".join(f"w{k}" for k in range(120)), "AB " * 150, " ".join(f"w{k}" for k in range(100)) + " #", "x$ y"]
    rows = [(i, pick.choice(texts), pick.choice(["en", "", None])) for i in range(60)]
    labels = {i: (pick.randrange(2), pick.randrange(2)) for i in range(0, 60, 2)}
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, lang string, mask int")
    said = spark.createDataFrame([(i, *v) for i, v in labels.items()] + [(0, 0, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    found = filter_audit.audit_filters(docs, said, F.col("lang")).collect()
    got = {tuple(r)[:3]: tuple(r)[4:] for r in found}
    assert len(found) == len(got) and got == _plain_audit(rows, labels)
    assert filter_audit.audit_filters(docs.limit(0), said, F.col("lang")).isEmpty()


def _plain_products(rows, asked, k):
    whole = {i: np.floor(np.array(v, dtype=np.float32).astype(np.float64) * 1024).astype(np.int64) for i, v in rows}
    return {(q, r, i, -s) for q in asked for r, (s, i) in enumerate(sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:k], 1)}


@pytest.mark.parametrize("block_rows", [40, 10_000])
@pytest.mark.parametrize("spread", [0.02, 1.0])
def test_largest_products_equal_brute_force(spark, block_rows, spread):
    make = np.random.default_rng(2)
    near = make.normal(size=(8, 6))[make.integers(0, 8, 700)] + spread * make.normal(size=(700, 6))
    rows = [(i, v) for i, v in enumerate(near.tolist())] + [(1000 + i, near[0].tolist()) for i in range(60)] + [(2000, [0.0] * 6)]
    odd = [(3000, None), (3001, [1.0, None] + [0.0] * 4), (3002, [float("nan")] * 6), (3003, [float("inf")] * 6), (3004, [9.0]), (None, [9.0] * 6), (3100, [])]
    df = spark.createDataFrame([(*r, 0) for r in rows + odd], "vec_id long, embedding array<float>, rank int").repartition(4)
    got = cover_tree.top_products(df, F.col("vec_id") % 100 == 0, 10, block_rows=block_rows).collect()
    assert len(got) == len(set(map(tuple, got)))
    assert set(map(tuple, got)) == _plain_products(rows, [i for i, _ in rows if i % 100 == 0], 10)


def test_trees_pass_over_most_pairs_of_clustered_vectors(monkeypatch):
    make = np.random.default_rng(4)
    centres = make.integers(-9000, 9000, size=(60, 8))
    vectors = centres[make.integers(0, 60, 6000)] + make.integers(-20, 20, size=(6000, 8))
    compared = []
    add = cover_tree.Best.add
    monkeypatch.setattr(cover_tree.Best, "add", lambda self, q, rows, scores: (compared.append(len(rows)), add(self, q, rows, scores)))
    best = cover_tree.search(vectors[:200], vectors, 5)
    exact = np.sort(vectors[:200] @ vectors.T, axis=1)[:, :-6:-1]
    assert (np.stack(best.scores) == exact).all()
    assert sum(compared) < 0.2 * 200 * len(vectors)


def test_few_vectors_and_none(spark):
    df = spark.createDataFrame([(0, [1.0]), (100, [-1.0])], "vec_id long, embedding array<float>")
    assert sorted(map(tuple, cover_tree.top_products(df, F.col("vec_id") % 100 == 0).collect())) == [(0, 1, 100, -1024 ** 2), (100, 1, 0, -1024 ** 2)]
    assert cover_tree.top_products(df.limit(0), F.lit(True)).isEmpty()
