"""Language and toxicity models: accuracy on documents they haven't learned from."""

import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from skyfold.llm import jobs, language_id, toxicity


def test_out_of_place_distance_against_a_plain_version():
    texts = {"x": "abc abd abc", "y": "zzy zzy yx"}
    size = 400
    orders = {k: list(language_id.ranked(*language_id.gram_counts(t))) for k, t in texts.items()}
    places = np.full((2, 1 << 16), size, dtype=np.int32)
    for row, order in enumerate(orders.values()):
        places[row, order] = np.arange(len(order))
    own = list(language_id.ranked(*language_id.gram_counts("abc yx")))
    distance = {k: sum(abs(i - (o.index(g) if g in o else size)) for i, g in enumerate(own)) for k, o in orders.items()}
    lang, score = language_id.Profiles(list(texts), places).nearest(*language_id.gram_counts("abc yx"))
    assert lang == min(distance, key=distance.get)
    assert np.isclose(score, 1 - min(distance.values()) / sum(size - i for i in range(len(own))))


def test_toxicity_of_held_out_documents(spark, small_dir):
    found = jobs.document_toxicity(spark, small_dir)
    assert found.columns == ["doc_id", "held_out", "score", "predicted"]
    labels = spark.read.parquet(f"{small_dir}/labels.parquet").select("doc_id", "toxic")
    rows = found.join(labels, "doc_id").filter("held_out AND toxic IS NOT NULL").collect()
    assert len(rows) > 50
    assert np.mean([r.predicted == r.toxic for r in rows]) > 0.9


def test_ftrl_finds_the_word_that_matters():
    rng = np.random.default_rng(3)
    words = [f"w{i}" for i in range(200)]
    texts = [" ".join(rng.choice(words, 30)) + (" vile" if i % 4 == 0 else "") for i in range(400)]
    w = toxicity.ftrl([(np.unique(toxicity.features(t)), int(i % 4 == 0)) for i, t in enumerate(texts)])
    model = toxicity.Model(float(w[-1]), w[:-1].astype(np.float32))
    assert model.score("w1 w2 vile w3") > 0.5 > model.score("w1 w2 w3 w4")
    assert np.count_nonzero(w) < len(np.unique(np.concatenate([toxicity.features(t) for t in texts]))) / 20


def test_ftrl_takes_little_memory_beside_its_state():
    tracemalloc.start()
    try:
        weights = toxicity.ftrl([(np.array([3, 5]), 1), (np.array([4]), 0)])
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 6 * weights.nbytes
