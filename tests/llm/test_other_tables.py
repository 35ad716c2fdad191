"""Operators on embeddings and URLs."""

from __future__ import annotations

import numpy as np

from wayfarer.llm import nearest_neighbours as search
from wayfarer.llm.nearest_neighbours import nearest_neighbours
from wayfarer.llm.url_filter import judged_urls

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow")]


def test_neighbours_of_clustered_vectors(spark):
    random = np.random.default_rng(5)
    vectors = np.repeat(random.normal(size=(50, 12)), 100, axis=0) * 3 + random.normal(size=(5000, 12))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5001, [0.0] * 12), (5002, [float("nan")] * 12), (5003, [None] * 12), (5004, [1.0]), (None, [1.0] * 12), rows[0]]
    found = nearest_neighbours(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).toPandas()
    scores = vectors[::20] @ vectors.T
    scores[np.arange(250), np.arange(0, 5000, 20)] = -np.inf
    true = {(20 * q, int(v)) for q, row in enumerate(np.argsort(-scores, axis=1)[:, :20]) for v in row}
    assert len(found) == 5000 and len(true & set(zip(found.query_id, found.vec_id))) >= 0.9 * len(true)
    assert np.allclose(found.score, (vectors[found.query_id] * vectors[found.vec_id]).sum(axis=1))


def test_matches_of_a_query_do_not_grow_with_its_window(spark, monkeypatch):
    """Vectors that point everywhere alike take wide windows, here of many small ranges."""
    merged, ranked = [], search._ranked
    monkeypatch.setattr(search, "RANGE_ROWS", 64)
    monkeypatch.setattr(search, "QUERY_ROWS", 20)
    monkeypatch.setattr(search, "_ranked", lambda found, k: merged.append(found) or ranked(found, k))
    vectors = np.random.default_rng(6).normal(size=(2000, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    found = nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), k=5).toPandas()
    scores = vectors[::20] @ vectors.T
    scores[np.arange(100), np.arange(0, 2000, 20)] = -np.inf
    true = {(20 * q, int(v)) for q, row in enumerate(np.argsort(-scores, axis=1)[:, :5]) for v in row}
    assert len(found) == 500 and len(true & set(zip(found.query_id, found.vec_id))) >= 0.9 * len(true)
    assert merged[-1].groupBy("query_id").count().agg({"count": "max"}).first()[0] <= search.CURVES * 5


def test_few_vectors_and_ties(spark):
    schema = "vec_id long, embedding array<float>"
    found = nearest_neighbours(spark.createDataFrame([(i, [1.0, 1.0]) for i in (0, 7, 3)], schema)).orderBy("rank").collect()
    assert [(r.query_id, r.rank, r.vec_id, r.score) for r in found] == [(0, 1, 3, 2.0), (0, 2, 7, 2.0)]
    assert nearest_neighbours(spark.createDataFrame([], schema)).collect() == []


def test_rules_and_odd_urls(spark):
    urls = ["http://Example.COM/en/1?x#y", "https://www.example.com/en/", "http://a.example.com/enx", "ftp://com", "no url", "", None,
            "http://com?a://b/c", "http://xcom/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = sorted(judged_urls(pages, RULES).collect())
    assert [(r.host, r.path, r.rule) for r in got] == [
        ("example.com", "/en/1", "example.com/en/"), ("www.example.com", "/en/", "www.example.com/en/"), ("a.example.com", "/enx", "com/"),
        ("com", "", None), ("", "", None), ("", "", None), ("", "", None), ("com", "", None), ("xcom", "/", None)]
    assert [r.verdict for r in got[:3]] == ["block", "allow", "allow"] and got[6].verdict == "allow"


def test_undecided_urls_follow_their_like(spark):
    urls = [f"http://site{i}.com/news/{i}" for i in range(80)] + [f"http://example.com/en/casino{i}" for i in range(80)]
    asked = ["http://site.org/news/5", "http://other.org/casino7/casino"]
    pages = spark.createDataFrame(list(enumerate(urls + asked)), "page_id long, url string")
    got = {r.page_id: r.verdict for r in judged_urls(pages, RULES).collect()}
    assert (got[160], got[161]) == ("allow", "block")
    assert judged_urls(pages.limit(0), RULES).collect() == []


def test_unseen_hosts_are_judged_by_their_words(spark):
    # Made-up hosts: blocked and allowed ones under .com, undecided ones under .org.
    random = np.random.default_rng(8)
    bad, good = ["casino", "poker", "jackpot", "betting"], ["garden", "history", "science", "museum"]

    def url(words, domain, path):
        return f"http://{'-'.join(random.choice(words, 2))}{random.integers(10 ** 6)}.{domain}{path}"
    urls = [url(w, d, "/ads/x" if w is bad and d == "com" else "/x") for d in ("com", "org") for w in (bad, good) for _ in range(150)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r for r in judged_urls(pages, [("com", "/", "allow"), ("com", "/ads/", "block")]).collect()}
    assert sum(got[i].verdict == "block" for i in range(300, 450)) >= 140
    assert sum(got[i].verdict == "block" for i in range(450, 600)) <= 8


def test_rules_are_not_learned_again(spark):
    """Sites whose other pages a rule blocks are not blocked for their names."""
    urls = [f"http://site{'abcdefgh'[i % 8]}.{domain}/{part}/{i}" for i in range(64)
            for domain, part in (("com", "en"), ("com", "fr"), ("net", "fr"), ("net", "en"))]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = [("com", "/", "allow"), ("com", "/fr/", "block"), ("net", "/fr/", "block")]
    got = judged_urls(pages, rules).where("rule is null").collect()
    assert len(got) == 64 and all(r.verdict == "allow" for r in got)
