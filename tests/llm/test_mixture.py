from collections import defaultdict

import pytest

from kiln.llm.mixture import mixed_documents, mixture, source_targets


def reshared(sizes, weights, share, most):
    """Targets by handing out the excess over and over."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, target = set(), {}
    while True:
        left = share * sum(sizes.values()) - sum(most * sizes[s] for s in full)
        free = [s for s in names if s not in full]
        target = {s: most * sizes[s] if s in full else left * weight[s] / sum(weight[f] for f in free) for s in names}
        over = {s for s in free if target[s] > most * sizes[s]}
        if not over:
            return target
        full |= over


@pytest.mark.parametrize("sizes", [{"a": 100, "b": 10, "c": 5000, None: 7}, {"z": 10}, {"a": 1, "B": 1, "é": 1, "b": 0},
                                   {f"s{i}": 10 * i * i for i in range(12)}])
def test_targets(spark, sizes):
    df = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in source_targets(df, (3, 1, 2), 1.5, 2.0).collect()}
    assert got == pytest.approx(reshared(sizes, (3, 1, 2), 1.5, 2.0))


def test_taken_words_meet_the_targets(spark):
    rows = [(i, " ".join("w" * (1 + i % 9)), f"s{i % 4}" if i % 3 else "big", "x") for i in range(3000)]
    rows += [(9000, None, None, "x"), (9001, "", None, "x"), (1, "again and again", "s1", "x"), (None, "no id", "s2", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies string")
    out = mixture(docs).collect()
    assert len(out) == len(rows)
    taken, target = defaultdict(int), {}
    for r in out:
        assert 0 <= r.copies <= 2
        assert r.taken == r.copies * r.size + r.rest <= 2 * r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 0.5 for s in target)
    again = sorted(map(tuple, mixture(docs.repartition(7)).collect()), key=repr)
    assert again == sorted(map(tuple, out), key=repr)
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(r.copies + (r.rest > 0) for r in out)
    assert sum(len((r.text or '').split()) for r in mixed.collect()) == sum(taken.values())


def test_empty_table(spark):
    assert mixture(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0


def test_one_long_document_per_source_meets_its_budget(spark):
    docs = spark.createDataFrame([(i, " ".join(["word"] * 1000), s) for i, s in enumerate("abc")], "doc_id long, text string, source string")
    taken = {r.source: r.taken for r in mixture(docs).collect()}
    assert taken == {"a": 2000, "b": 833, "c": 1667}
    assert sorted(len(r.text.split()) for r in mixed_documents(docs).where("source != 'a'").collect()) == [667, 833, 1000]
