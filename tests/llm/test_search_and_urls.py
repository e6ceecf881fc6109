"""Ranked search, URL verdicts and whitening against plain versions of the same rules."""

from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

import aridlake.llm.lexical_search as search
from aridlake.llm import jobs
from aridlake.llm.url_filter import fitting_rule, judge_urls, split_name, word_evidence
from aridlake.llm.whitening import bidiagonalise, whiten_embeddings

DOCS = "doc_id bigint, text string, item string"


def by_hand(docs, items, k):
    """Scores of all pairs, from the definition."""
    texts = [(d, Counter(search.terms((t or "").encode()))) for d, t in docs]
    n, total = sum(bool(t) for _, t in texts), sum(t.total() for _, t in texts)
    holding = Counter(term for _, t in texts for term in t)
    out = []
    for item, text in items:
        scores = []
        for doc, own in texts:
            norm = search.length_norm(own.total(), n, total)
            s = sum(search.term_weight(n, holding[q]) * (10**9 * own[q] // (1000 * own[q] + 12 * norm))
                    for q in search.terms((text or "").encode()) if own[q])
            if s and doc is not None:
                scores.append((-s, doc))
        out += [(item, r, d, -s) for r, (s, d) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def test_search_finds_the_best_documents_of_every_item(spark):
    dice = np.random.default_rng(5)
    word = lambda: "w" + str(min(60, dice.zipf(1.4)))
    docs = [(i, " ".join(word() for _ in range(dice.integers(1, 60)))) for i in range(400)]
    docs += [(1000 + i, docs[0][1]) for i in range(40)] + [(2000, None), (2001, ""), (2002, "É¼ w1,W1"), (None, "w1 w2")]
    docs += [docs[7]]
    items = [(i, " ".join(word() for _ in range(6))) for i in range(30)] + [(50, None), (51, "..."), (52, "é É¼ W1")]
    found = search.search_documents(spark.createDataFrame([(*d, "x") for d in docs], DOCS).repartition(5),
                                    spark.createDataFrame(items, "item_id bigint, text string"), 7)
    assert sorted(map(tuple, found.collect())) == by_hand(docs, items, 7)


def test_search_in_several_blocks_and_on_empty_tables(spark, monkeypatch):
    docs = [(i, f"w{i % 7} w{i % 3} common") for i in range(50)]
    items = [(i, f"w{i} common") for i in range(9)]
    frame, asked = spark.createDataFrame(docs, "doc_id bigint, text string"), spark.createDataFrame(
        items, "item_id bigint, text string")
    monkeypatch.setattr(search, "BLOCK_ITEMS", 4)
    assert sorted(map(tuple, search.search_documents(frame, asked, 3).collect())) == by_hand(docs, items, 3)
    assert search.search_documents(frame.limit(0), asked).count() == 0
    assert search.search_documents(frame, asked.limit(0)).count() == 0


def test_search_scores_few_pairs_where_topics_differ():
    texts = [Counter({b"t%d" % (i % 4): 2}) for i in range(64)]
    items = search.Items(texts, {b"t%d" % i: i for i in range(4)}, np.full(4, 1000), 2, np.ones(64, np.int64))
    values = np.zeros((512, 4), np.float32)
    values[np.arange(512), np.arange(512) % 4] = np.random.default_rng(2).permutation(512) + 1000
    assert items.search(values, np.arange(512)) <= 64 * 512 / 2
    # Once every item has results, most other documents are ruled out in groups.
    assert items.search(values, np.arange(512)) <= 64 * 512 / 8


def test_benchmark_matches_equal_their_sql(spark, sf001):
    con = duckdb.connect()
    for name in ("documents", "benchmark"):
        con.sql(f"create view {name} as from '{sf001}/{name}.parquet'")
    want = con.sql(jobs.BENCHMARK_MATCHES_SQL).fetchall()
    assert sorted(map(tuple, jobs.benchmark_matches(spark, sf001).collect())) == sorted(want)


def test_names_are_split_into_their_most_probable_words():
    known = [(0, 5, 40), (5, 5, 30), (0, 2, 900), (3, 2, 800), (10, 6, 50)]
    assert split_name("cheappillsonline", known, 10**6) == ["cheap", "pills", "online"]
    assert split_name("zqcheapzq", [(2, 5, 40)], 10**6) == ["zq", "cheap", "zq"]
    assert split_name("", [], 10) == []


def test_the_longest_rule_for_a_host_wins():
    rules = {"org": [("/", "allow")], "a.org": [("/x", "block"), ("/x/y", "allow")]}
    assert fitting_rule("www.a.org", "/x/1", rules) == ("a.org/x", "block")
    assert fitting_rule("a.org", "/x/y", rules) == ("a.org/x/y", "allow")
    assert fitting_rule("ba.org", "/x", rules) == ("org/", "allow")
    assert fitting_rule("a.org", "", rules) == fitting_rule("", "", rules) == (None, None)


def test_urls_are_judged_by_rules_and_by_words(spark):
    text = "<p>the river runs past the mill and the town</p>"
    urls = ["http://CheapPills.example.com/Shop?q=/x", "https://rivermill.example.com", "http://a.net/best-casino-bets#x",
            "https://free-bets.org/?a", "no url", None, "x://", "http://free-bets.org/?a", "ftp://rivermill.example.com"]
    pages = spark.createDataFrame([(i, u, text, "x", 1.0) for i, u in enumerate(urls)],
                                  "page_id bigint, url string, html string, name string, score double")
    got = {r.page_id: r for r in judge_urls(pages.unionByName(pages), [("org", "/", "allow")]).collect()}
    assert judge_urls(pages.unionByName(pages)).count() == 2 * len(urls)
    assert [got[i].verdict for i in range(len(urls))] == [
        "block", "allow", "block", "allow", "allow", "allow", "allow", "allow", "allow"]
    assert (got[0].host, got[0].path, got[0].rule) == ("cheappills.example.com", "/Shop", None)
    assert (got[3].host, got[3].path, got[3].rule) == ("free-bets.org", "/", "org/")
    assert {(got[i].host, got[i].path) for i in (4, 5, 6)} == {("", "")}
    assert judge_urls(pages.limit(0)).count() == 0


def test_held_out_site_names_are_told_apart():
    from aridlake.llm.url_examples import ORDINARY, UNWANTED
    right = 0
    for fold in range(5):
        kept = lambda names: [n for i, n in enumerate(names) if i % 5 != fold]
        evidence = word_evidence(kept(UNWANTED), kept(ORDINARY))
        for names, sign in ((UNWANTED, 1), (ORDINARY, -1)):
            for name in names[fold::5]:
                known = [evidence[w] for w in name.split("-") if w in evidence]
                right += not known or sum(known) * sign > 0
    assert right >= 0.75 * (len(UNWANTED) + len(ORDINARY))


def test_whitening_equals_an_eigendecomposition(spark):
    dice = np.random.default_rng(3)
    vectors = dice.normal(size=(300, 5)) * [0.5, 0.3, 0.2, 0.1, 0.05]
    rows = [(i, v, 0) for i, v in enumerate(vectors.tolist())] + [
        (900, None, 0), (901, [], 0), (902, [1.0] * 4 + [None], 0), (903, [float("nan")] * 5, 0),
        (904, [float("inf")] * 5, 0), (905, [1.0, 2.0], 0)]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, component int").repartition(3)
    found = sorted(whiten_embeddings(frame, 3).collect())
    x = np.floor(1024 * vectors).astype(np.int64) + 100_000
    z = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(z.T @ z / 300)
    want = np.abs(z @ axes[:, :1:-1] / np.sqrt(values[:1:-1]))
    assert [(r.vec_id, r.component) for r in found] == [(i, c) for i in range(300) for c in (1, 2, 3)]
    assert np.allclose(np.abs([r.whitened for r in found]).reshape(300, 3), want, atol=1e-9)
    assert np.allclose([r.explained for r in found[:3]], values[:1:-1] / values.sum(), rtol=1e-10)
    exact = ((300 * x - x.sum(axis=0)) ** 2).sum(axis=1)
    assert [int(r.deviation) for r in found[::3]] == exact.tolist() and found[0].identity_error < 1e-9


@pytest.mark.parametrize("values", [[4, 4, 4, 1], [3, 0, 0, 0], [2, 2, 1e-3, 0]])
def test_equal_and_missing_singular_values(values):
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(4, 4)))[0]
    a = np.diag(values) @ turn
    found, axes = bidiagonalise(lambda c: a.T @ (a @ c), 4, 4)
    assert np.allclose(found, values, atol=1e-7)
    assert np.allclose(np.linalg.norm(a @ axes, axis=0), values, atol=1e-7)


def test_whitening_without_variation(spark):
    same = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(4)], "vec_id bigint, embedding array<double>")
    assert whiten_embeddings(same).count() == whiten_embeddings(same.limit(0)).count() == 0
    line = same.withColumn("embedding", F.array(F.col("vec_id").cast("double"), F.lit(1.0)))
    assert {r.component for r in whiten_embeddings(line).collect()} == {1}
