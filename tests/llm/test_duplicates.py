"""Exact and near duplicates against brute-force versions."""

import re
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from skyfold.llm import hyperminhash
from skyfold.llm.components import components
from skyfold.llm.word_memory import WordMemory


def normal(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def brute_components(docs, size, similarity):
    """Component of each document by comparing all pairs."""
    sets = {}
    for i, text in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        n = max(1, len(words) - size + 1)
        sets[i] = {tuple(words[k:k + size]) for k in range(n)} if words else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(i for i in sets if sets[i])
    for k, a in enumerate(ids):
        for b in ids[k + 1:]:
            small, large = sorted((len(sets[a]), len(sets[b])))
            if 100 * small >= similarity * large and find(a) != find(b):
                common = len(sets[a] & sets[b])
                if 100 * common >= similarity * (small + large - common):
                    x, y = sorted((find(a), find(b)))
                    root[y] = x
    return {i: (len(s), find(i)) for i, s in sets.items()}


@pytest.mark.parametrize("block_texts", [4000, 7])
def test_near_duplicates_in_chains_and_large_groups(spark, block_texts):
    """Made-up texts: each copy changes some words, so that links form chains."""
    rng = np.random.default_rng(5)
    base = [f"w{i}" for i in range(80)]
    docs = []
    for i in range(120):
        words = list(base)
        for at in rng.integers(0, 80, size=rng.integers(0, 5)):
            words[at] = f"x{rng.integers(1000)}"
        docs.append((i, " ".join(words)))
    docs += [(1000 + i, " ".join(f"w{j}" for j in range(3 * i, 3 * i + 60))) for i in range(10)]
    got = hyperminhash.near_duplicates(spark.createDataFrame(docs, "doc_id long, text string"), 5, 80, block_texts=block_texts,
                                       block_sketches=block_texts)
    want = brute_components(docs, 5, 80)
    assert len({c for _, c in want.values()}) > 3
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got.collect()} == want


def test_texts_that_only_share_a_band_are_not_grouped(spark):
    """Made-up sketches: a shares a band with b and with c, but only b looks like a."""
    rng = np.random.default_rng(3)
    a, other = rng.integers(0, 1 << 15, size=(2, hyperminhash.REGISTERS), dtype=np.uint16)
    b, c = a.copy(), other.copy()
    b[:20], c[:8] = other[:20], a[:8]
    rows = [(name, 100, r.tobytes(), [1, 2]) for name, r in ((b"a", a), (b"b", b), (b"c", c))]
    texts = spark.createDataFrame(rows, "signature binary, n long, registers binary, bands array<long>")
    assert [{bytes(x) for x in r} for r in hyperminhash.likely_links(texts, 85, 100).collect()] == [{b"a", b"b"}]


def parts_of_links(n, links, order):
    """What joined_parts makes of sketches that all look alike when only ``links`` are confirmed."""
    linked = np.zeros((n, n), dtype=bool)
    for a, b in links:
        linked[a, b] = linked[b, a] = True
    registers = np.zeros((n, hyperminhash.REGISTERS), dtype=np.uint16)
    return hyperminhash.joined_parts(registers, np.full(n, 100), 80, order, lambda row, likely: likely & linked[row]).tolist()


def test_links_count_whichever_component_is_the_largest():
    a, u, v, b, w = range(5)
    assert parts_of_links(5, [(a, u), (u, v), (v, b), (b, w)], [a, u, b, v, w]) == [0] * 5
    rng = np.random.default_rng(9)
    for _ in range(300):
        n = int(rng.integers(1, 40))
        links = rng.integers(0, n, size=(n, 2)).tolist()
        want = list(range(n))
        for _ in range(n):
            for x, y in links:
                want[x] = want[y] = min(want[x], want[y])
        assert parts_of_links(n, links, rng.permutation(n)) == want


def test_near_copies_are_dropped_by_row(spark):
    """Made-up texts: ids 2 and 5 occur with several texts, and only near copies may go."""
    words = [" ".join(f"{c}{i}" for i in range(60)) for c in "abcd"]
    rows = [(1, words[0]), (2, words[0] + " end"), (2, words[1]), (5, words[2]), (5, words[2].upper()), (None, words[1] + " end"),
            (None, words[3]), (7, None), (7, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("row", F.lit("own"))
    got = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert got.columns == docs.columns
    kept = [(r.doc_id, r.text) for r in got.collect()]
    fives = [r for r in kept if r[0] == 5]
    assert len(fives) == 1 and fives[0] in rows
    assert {r for r in kept if r[0] != 5} == {(1, words[0]), (2, words[1]), (None, words[3]), (7, None), (7, "")}
    assert len(kept) == 6


def test_estimate_is_near_the_similarity():
    rng = np.random.default_rng(1)
    a = rng.integers(0, 1 << 63, size=1000, dtype=np.uint64)
    for common in (500, 800, 950):
        b = np.concatenate((a[:common], rng.integers(0, 1 << 63, size=1000 - common, dtype=np.uint64)))
        agreeing = np.array([(hyperminhash.sketch(a) == hyperminhash.sketch(b)).mean()])
        guess = hyperminhash.estimate(agreeing, 1000, np.array([1000]))[0]
        assert abs(guess - common / (2000 - common)) < 0.1


def test_components_of_random_graph(spark):
    rng = np.random.default_rng(2)
    edges = [(int(a), int(b)) for a, b in rng.integers(0, 300, size=(160, 2))] + [(i, i + 1) for i in range(400, 440)]
    root = {i: i for e in edges for i in e}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    linked = {i for a, b in edges if a != b for i in (a, b)}
    got = components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert sorted(map(tuple, got)) == sorted((i, root[i]) for i in linked)
    assert components(spark.createDataFrame([], "a long, b long").select(F.col("a"), F.col("b"))).count() == 0


def test_components_around_a_hub(spark):
    """One node with most links, which hangs on a smaller one by a chain."""
    edges = [(5, i) for i in range(10, 3000)] + [(5, 3), (3, 4), (4, 1)]
    got = components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert sorted(map(tuple, got)) == [(i, 1) for i in (1, 3, 4, 5, *range(10, 3000))]


def test_word_memory_forgets_and_skips_long_words():
    memory = WordMemory(len, most=3, longest=4)
    assert [memory[w] for w in ("a", "bb", "ccc", "long word", "dddd", "a")] == [1, 2, 3, 9, 4, 1]
    assert set(memory) == {"dddd", "a"}


def test_word_memory_of_a_worker_stays_small():
    memory = WordMemory(len)
    assert [memory[f"w{k}"] for k in (*range(250_000), 7)][-1] == 2
    assert len(memory) <= 100_000
