import math

import pytest
from pyspark.sql import functions as F

from marketlens.operators import topics
from marketlens.plans import topics as review_topics


def _planted_docs(spark):
    import random

    rnd = random.Random(8)
    groups = [["茶", "杯", "壶", "叶"], ["鞋", "袜", "靴", "带"], ["米", "面", "油", "盐"]]
    rows = []
    for d in range(150):
        g = groups[d % 3]
        rows.append((d, [rnd.choice(g) for _ in range(12)]))
    rows.append((999, []))
    return spark.createDataFrame(rows, "doc long, tokens array<string>"), groups


def test_lda_laws_on_planted_topics(spark):
    docs, groups = _planted_docs(spark)
    tm = topics.lda_fit(docs, "doc", "tokens", k=3, iters=30, seed=3)
    top = topics.top_topics_per_document(tm, "doc", 3).collect()
    by_doc = {}
    for r in top:
        by_doc.setdefault(r["doc"], []).append(r)
    assert 999 not in by_doc
    for rows in by_doc.values():
        rows.sort(key=lambda r: r["rank"])
        w = [r["weight"] for r in rows]
        assert w == sorted(w, reverse=True) and sum(w) <= 1 + 1e-6
    mix = topics._mixtures(tm, "doc").collect()
    assert all(abs(sum(r["_mix"]) - 1) < 1e-6 for r in mix)
    best = {r["doc"]: r["topic"] for r in top if r["rank"] == 1}
    for g in range(3):
        assert len({best[d] for d in best if d % 3 == g}) == 1
    assert len({best[d] for d in best}) == 3
    matrix = topics.topic_term_matrix(tm).collect()
    assert len(matrix) == 3 * len(tm.vocabulary)
    for t in range(3):
        assert sum(r["weight"] for r in matrix if r["topic"] == t) == pytest.approx(1, abs=1e-6)
    desc = topics.describe_topics(tm, 4).collect()
    for t in range(3):
        terms = {r["term"] for r in desc if r["topic"] == t}
        assert any(terms == set(g) for g in groups)
    docs_per_topic = topics.top_documents_per_topic(tm, "doc", 10).collect()
    assert len(docs_per_topic) == 30
    for t in range(3):
        ws = [r["weight"] for r in sorted((r for r in docs_per_topic if r["topic"] == t), key=lambda r: r["rank"])]
        assert ws == sorted(ws, reverse=True)


def test_word_vectors_group_planted_words(spark):
    docs, groups = _planted_docs(spark)
    model = topics.word2vec_fit(docs, "tokens", size=20, min_count=5, window=5, iters=5, seed=1)
    vec = {r["term"]: r["vector"] for r in topics.word_vectors(model).collect()}
    assert set(vec) == {w for g in groups for w in g}

    def cos(a, b):
        return sum(x * y for x, y in zip(a, b)) / math.sqrt(sum(x * x for x in a) * sum(y * y for y in b))

    within = [cos(vec[a], vec[b]) for g in groups for a in g for b in g if a < b]
    across = [cos(vec[a], vec[b]) for g in groups for h in groups if g != h for a in g for b in h]
    assert sum(within) / len(within) > sum(across) / len(across)
    emb = topics.embedding_topics(docs, "doc", "tokens", model, k=3, seed=1).collect()
    assert all(0 < r["weight"] <= 1 and len(r["vector"]) == 20 for r in emb)


def test_review_topic_jobs(spark, sf):
    top = review_topics.review_topics_lda(spark, sf)
    assert top.where((F.col("rank") < 1) | (F.col("rank") > 3) | (F.col("topic") > 5)).count() == 0
    assert review_topics.describe_topics(spark, sf).count() == 30
    size = review_topics.vocabulary_size(spark, sf)
    assert review_topics.topic_term_matrix(spark, sf).count() == 6 * size
    vec = review_topics.word2vec_vectors(spark, sf).collect()
    assert vec and all(len(r["vector"]) == 100 and all(math.isfinite(x) for x in r["vector"]) for r in vec)
