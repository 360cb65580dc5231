"""Repeated passages against a brute-force search over every pair of windows."""

import random

import pytest

from kiln.llm.repeats import remove_repeats

SCHEMA = "doc_id long, text string, n_words string"


def brute(rows, span):
    """Removed words by comparing every window with every earlier document."""
    split = [(i, (t or "").encode().split()) for i, t, _ in rows]
    found = []
    for i, words in split:
        gone = set()
        for s in range(len(words) - span + 1):
            window = words[s:s + span]
            if i is not None and any(j is not None and j < i and any(w[k:k + span] == window for k in range(len(w)))
                                     for j, w in split):
                gone.update(range(s, s + span))
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone).decode()
        found.append((i, len(words), len(gone), kept))
    return sorted(found, key=repr)


@pytest.mark.parametrize("span", [6, 50])
def test_matches_brute_force(spark, span):
    rng = random.Random(span)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 4)))
    text = lambda n: " ".join(word() for _ in range(n))
    shared = [text(n) for n in (span - 1, span, span + 1, 2 * span, 3 * span + 7)]
    rows = []
    for i in range(40):
        parts = [text(rng.randint(0, 2 * span))]
        for _ in range(rng.randint(0, 3)):
            parts += [rng.choice(shared), text(rng.randint(0, 5))]
        rows.append((i * 3, rng.choice([" ", "\n", "\t \r\n"]).join(parts), "other"))
    rows += [(500, rows[4][1], None), (501, None, None), (502, "", None), (503, " \n ", None), (504, "a " * 300, None),
             (504, rows[7][1], None), (504, rows[7][1], None), (None, rows[3][1], None), (-7, shared[3] + " x", None)]
    got = remove_repeats(spark.createDataFrame(rows, SCHEMA).repartition(5), span)
    assert sorted(map(tuple, got.collect()), key=repr) == brute(rows, span)


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("size, parts", [(120, 2), (120, 12), (10, 2), (0, 2)])
def test_nothing_repeated(spark, size, parts):
    """Distinct documents, also one in each partition, and ones too short to hold a span."""
    rows = [(i, " ".join(f"w{i}x{k}" for k in range(size)), None) for i in range(12)]
    docs = spark.createDataFrame(spark.sparkContext.parallelize(rows, parts), SCHEMA)
    assert sorted(map(tuple, remove_repeats(docs).collect())) == [(i, size, 0, text) for i, text, _ in rows]
