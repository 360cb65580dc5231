import random

import numpy as np

from kiln.llm.toxicity import BITS, fit, score_documents, scores, telling_buckets, without_toxic

SCHEMA = "doc_id long, text string, score string"


def corpus(spark, n=600):
    """Made-up texts; 'grumbold' and 'vexling' stand for abuse."""
    rng = random.Random(8)
    words = ["".join(rng.choice("abcdefghilmnorstu") for _ in range(rng.randint(2, 8))) for _ in range(500)]
    docs, labels = [], []
    for i in range(n):
        text, toxic = [rng.choice(words) for _ in range(rng.randint(30, 300))], int(i % 5 == 0)
        for _ in range(3 * toxic):
            text.insert(rng.randrange(len(text)), rng.choice(["grumbold", "Vexling", "vexlings"]))
        docs.append((i, " ".join(text), "x"))
        labels.append((i, toxic))
    return spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(labels, "doc_id long, toxic int"), dict(labels)


def test_held_out_accuracy(spark):
    docs, labels, truth = corpus(spark)
    odd = spark.createDataFrame([(9001, None, None), (9002, "", None), (None, "no id", None), (9003, "word " * 100_000, None)], SCHEMA)
    model = fit(docs.unionByName(odd), labels.where("doc_id % 3 != 0").union(spark.createDataFrame([(1, None), (None, 1)], "a long, b int")))
    got = score_documents(docs.unionByName(odd), model).collect()
    assert len(got) == 604 and all(0 <= r.score <= 1 for r in got)
    held = [(r.score >= 0.5) == (truth[r.doc_id] == 1) for r in got if r.doc_id in truth and r.doc_id % 3 == 0]
    assert np.mean(held) > 0.97
    kept = without_toxic(docs, model)
    assert kept.columns == docs.columns
    assert kept.count() == sum(r.score < 0.5 for r in got if r.doc_id in truth)
    # A text's score doesn't depend on those it is read with.
    texts = [r.text for r in docs.limit(20).collect()]
    assert np.allclose(scores(model, texts), [scores(model, [t])[0] for t in texts])


def test_only_telling_buckets_reach_the_driver(spark):
    docs, labels, _ = corpus(spark, 100)
    known = docs.join(labels, "doc_id").selectExpr("text", "toxic label")
    one, many = (sorted(map(tuple, telling_buckets(known.repartition(n), 80, 20, 3.0).collect())) for n in (1, 9))
    assert one == many and 10 < len(one) < 1000 and all(0 <= bucket < 1 << BITS for bucket, _ in one)


def test_one_kind_of_label_and_empty_tables(spark):
    docs, labels, _ = corpus(spark, 20)
    clean = fit(docs, labels.where("toxic = 0"))
    assert all(r.score < 0.01 for r in score_documents(docs, clean).collect())
    nothing = fit(docs.limit(0), labels.limit(0))
    assert score_documents(docs.limit(0), nothing).count() == 0 and without_toxic(docs, nothing).count() == 20
