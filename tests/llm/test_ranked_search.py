import math
import random
import re
from collections import Counter

import numpy as np

from kiln.llm.ranked_search import BallTree, ranked_search, terms

DOCS, ITEMS = "doc_id long, text string, rank string, score int", "item_id long, text string, n int"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def own_terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def brute(docs, items, k=10):
    """Every document scored against every query, word by word."""
    docs = [(d, own_terms(t)) for d, t in docs]
    docs = [(d, t) for d, t in docs if t]
    n_docs, total = len(docs), sum(len(t) for _, t in docs)
    holding = Counter(t for _, ts in docs for t in set(ts))
    wanted = {}
    for i, text in items:
        wanted.setdefault(i, set()).update(own_terms(text))
    out = []
    for item, ts in wanted.items():
        scored = []
        for doc, words in docs:
            tf, m = Counter(words), 10 + 90 * len(words) * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * tf[t] // (1000 * tf[t] + 8 * m))
                        for t in ts if t in tf)
            if score > 0:
                scored.append((-score, doc is None, doc))
        out += [(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out, key=repr)


def check(spark, docs, items, **options):
    docs_df = spark.createDataFrame([(*d, "x", 1) for d in docs], DOCS)
    items_df = spark.createDataFrame([(*i, 1) for i in items], ITEMS)
    got = ranked_search(docs_df.repartition(3), items_df, **options)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect()), key=repr) == brute(docs, items)


def test_terms():
    for text in (None, "", "A-b_C4 é　ß ÀB", "x" * 9, "\x00\x7f", "İK 1,5\n"):
        assert [t.decode() for t in terms(text)] == own_terms(text)


def test_search_matches_scoring_everything(spark):
    rng = random.Random(3)
    words = [f"w{int(rng.paretovariate(0.7)) % 3000}" for _ in range(9000)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    docs = [(i, text(rng.randint(1, 60))) for i in range(2500)]
    items = [(i, text(rng.randint(1, 25))) for i in range(40)]
    check(spark, docs, items)
    check(spark, docs, items, block_terms=100)


def test_odd_rows(spark):
    docs = [(5, "Same words here"), (3, "same WORDS here"), (3, "same words here"), (None, "same words here"), (1, None), (2, ""),
            (4, "..."), (7, "other é text " * 40_000), (8, "common"), (9, "common same")] + [(100 + i, "many equal copies") for i in range(300)]
    items = [(1, "same words"), (1, "é"), (2, "nothing fits"), (3, None), (None, "COMMON equal"), (4, "same words"), (4, "same words")]
    check(spark, docs, items)
    check(spark, docs, [])
    check(spark, [], items)
    check(spark, [(1, None)], items)


def test_bounds_hold_and_prune():
    rng = np.random.default_rng(2)
    # Thirty groups of much the same documents.
    groups = rng.integers(0, 400, (30, 12)), rng.integers(10**5, 10**6, (30, 12))
    groups[0].sort(axis=1)
    of = rng.integers(0, 30, 3000)
    rows, starts = groups[0][of], np.arange(0, 12 * 3001, 12)
    columns, values = rows.ravel(), (groups[1][of] + rng.integers(0, 2000, (3000, 12))).ravel()
    weights = rng.integers(0, 9000, 430)
    query = np.unique(rows[17])
    tree = BallTree(starts, columns, values, weights, np.array([0, len(query)]), query, leaf=16)
    wanted = np.zeros(430, dtype=np.int64)
    wanted[query] = weights[query]
    scores = np.add.reduceat(wanted[columns] * values, starts[:-1])
    for (first, last, *_), bound in zip(tree.nodes, tree.bounds[0]):
        assert scores[tree.rows[first:last]].max() <= bound
    best = np.zeros(10, dtype=np.int64)
    found, exact = tree.search(0, wanted, best)
    assert sorted(exact) == sorted(scores)[-10:] and (scores[found] == exact).all()
    assert (tree.bounds[0] < best[0]).mean() > 0.3
