import random

import pytest
import xxhash

from kiln.llm.groups import connected_components
from kiln.llm.simhash import _finer, _masks, fingerprints, near_duplicates, one_of_each_group


def plain_fingerprint(text, shingle=3):
    words = (text or "").encode().lower().split()
    parts = [b" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(nodes, linked):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def test_fingerprints_by_definition():
    texts = [None, "", " \n", "one", "Two words", "ÄÖ three WORDS here", "a b c d e f g " * 40, "x\x85y z\x0bq r"]
    assert [int(x) for x in fingerprints(texts)] == [plain_fingerprint(t) for t in texts]


@pytest.mark.parametrize("group_rows", [2, 50_000])
def test_groups_match_all_pairs(spark, group_rows):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(400)]
    rows = []
    for i in range(60):
        base = [rng.choice(words) for _ in range(120)]
        for _ in range(rng.choice([1, 1, 2, 5])):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append((len(rows) + 1, " ".join(copy), 0))
    rows += [(900, None, 0), (901, "", 0), (902, rows[3][1].upper(), 0)]
    prints = {i: plain_fingerprint(t) for i, t, _ in rows}
    want = plain_components(sorted(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id int").repartition(4)
    got = {r.doc_id: r for r in near_duplicates(docs, group_rows=group_rows).collect()}
    assert {i: r.component_id for i, r in got.items()} == want
    assert {i: r.fingerprint % (1 << 64) for i, r in got.items()} == prints
    assert 2 < sum(i != c for i, c in want.items())
    kept = one_of_each_group(docs.unionByName(docs.limit(5)))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values()))


@pytest.mark.parametrize("distance", [0, 1, 3, 5])
def test_finer_keys_find_every_pair(distance):
    rng = random.Random(distance)
    for _ in range(200):
        flipped = sum(1 << b for b in rng.sample(range(64), distance))
        agreeing = [m for m in _masks(distance) if not m & flipped]
        assert agreeing
        assert all(any(not f & flipped for f in _finer(m, distance)) for m in agreeing)
    if 0 < distance <= 3:
        assert min(f.bit_count() for m in _masks(distance) for f in _finer(m, distance)) >= 46


def test_an_id_at_several_texts_ties_their_groups(spark):
    rows = [(1, "a b c d"), (5, "a b c d"), (5, "e f g h i"), (7, "e f g h i"), (5, "x y z"), (8, "x y z"), (9, "none of these")]
    got = {r.doc_id: r.component_id for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: 1, 5: 1, 7: 1, 8: 1, 9: 9}


def test_rows_without_id_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (None, "a b c d"), (2, "a b c d")], "doc_id long, text string")
    assert sorted((r.doc_id, r.component_id) for r in near_duplicates(docs).collect() if r.doc_id) == [(2, 2)]
    assert one_of_each_group(docs).count() == 3
    assert near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("n", [2, 40])
def test_components_of_a_long_path(spark, n):
    nodes = list(range(n))
    random.Random(n).shuffle(nodes)
    edges = spark.createDataFrame([*zip(nodes, nodes[1:]), (500, 501), (501, 502), (700, 700)], "a long, b long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {**{i: 0 for i in range(1, n)}, 501: 500, 502: 500}


def test_no_text_is_dropped_for_another_with_its_id(spark):
    rows = [(5, "a b c d"), (5, "e f g h i"), (5, "e f g h i"), (7, "e f g h i"), (9, "none of these words")]
    kept = one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect())) == [(5, "a b c d"), (5, "e f g h i"), (9, "none of these words")]
