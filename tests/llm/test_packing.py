import os
import random
from collections import defaultdict

import numpy as np
import pytest

from kiln.llm import packing
from kiln.llm.packing import Packer, Tokeniser, pack_documents

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
needs_vocabulary = pytest.mark.skipif(not os.path.exists(PATH), reason="TOKENIZER_DIR names no vocabulary")


def plain_ids(texts):
    from tokenizers import Tokenizer

    return [e.ids for e in Tokenizer.from_file(PATH).encode_batch(texts, add_special_tokens=False)]


def odd_texts():
    rng = random.Random(3)
    parts = ["word", "Word.", "it's", "IT'S", "'s", "...", "a.b", "x,y", "),", "12.5", "Ünï", "é", "́x", "ΣΑΣ", "ΑΣ.", "İ", "ß",
             "<|endoftext|>", "<|ENDOFTEXT|>", "日本", " ", "\x85", " ", "\x1c", "😀", "long" * 20, "don't,", "'LL", ".", ","]
    texts = ["".join(rng.choice(parts) + rng.choice([" ", " ", "\n", "\t", "", "\x0b", "\x0c", "\r\n"]) for _ in range(rng.randint(0, 30)))
             for _ in range(1500)]
    return ["", " ", *texts]


@needs_vocabulary
def test_ids_equal_those_of_whole_texts():
    texts, encode = odd_texts(), Tokeniser(PATH)
    want = plain_ids(texts)
    for i in range(0, len(texts), 100):
        for text, got, ids in zip(texts[i:i + 100], encode(texts[i:i + 100]), want[i:i + 100]):
            assert got.tolist() == ids, repr(text)


@needs_vocabulary
@pytest.mark.parametrize("open_windows", [4096, 3])
def test_every_id_lies_in_one_piece(spark, monkeypatch, open_windows):
    monkeypatch.setattr(packing, "OPEN_WINDOWS", open_windows)
    rng = random.Random(4)
    texts = [" ".join(rng.choice(["alpha", "beta.", "Gamma,"]) for _ in range(rng.choice([1, 5, 20, 90, 400]))) for _ in range(200)]
    rows = [(i, t, "x") for i, t in enumerate([*texts, None, ""])]
    docs = spark.createDataFrame([*rows, (None, "no id", "x")], "doc_id long, text string, start string").repartition(2)
    out = pack_documents(docs, PATH, 64).collect()
    parts, sequences = defaultdict(list), defaultdict(list)
    for r in out:
        assert len(r.token_ids) == 4 * r.length > 0
        parts[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    want = plain_ids([t or "" for _, t, _ in rows])
    for (i, _, _), ids in zip(rows, want):
        own = sorted(parts[i], key=lambda r: r.start)
        assert np.frombuffer(b"".join(r.token_ids for r in own), "<u4").tolist() == [*ids, 2]
        assert [r.start for r in own] == [sum(x.length for x in own[:k]) for k in range(len(own))]
        assert {r.doc_tokens for r in own} == {len(ids) + 1}
    fills = []
    for own in sequences.values():
        own.sort(key=lambda r: r.offset)
        assert [r.offset for r in own] == [sum(x.length for x in own[:k]) for k in range(len(own))]
        fills.append(sum(r.length for r in own))
    assert max(fills) == 64
    if open_windows == 4096:
        assert sum(f < 64 for f in fills) <= 2
    assert pack_documents(docs.limit(0), PATH).count() == 0


def test_level_with_the_smallest_sum_of_squares():
    rng, packer, size = random.Random(5), Packer(12), 12
    for _ in range(2000):
        n, counts = rng.randint(1, 12), packer.counts.copy()
        def cost(level):
            after = counts.copy()
            after[level] -= level > 0
            after[level + n] += level + n < size
            return int((after[1:size] ** 2).sum())
        best = min(cost(h) for h in range(size - n + 1) if h == 0 or counts[h])
        packer.add((0, 0, b"\0" * 4 * n, n))
        assert int((packer.counts[1:size] ** 2).sum()) == best


def test_closing_some_windows_keeps_the_emptiest_and_every_token():
    rng, packer = random.Random(9), Packer(50)
    added = closed = 0
    for i in range(3000):
        n = rng.randint(1, 50)
        added += n
        for window in filter(None, [packer.add((i, 0, b"\0" * 4 * n, n))]):
            closed += sum(len(p[2]) // 4 for p in window)
        if packer.counts.sum() > 8:
            full = [sum(len(p[2]) // 4 for p in window) for window in packer.close(4)]
            assert set(full) == {50} and packer.counts.sum() <= 4
            closed += sum(full)
            assert {level: len(w) for level, w in packer.windows.items() if w} == {i: c for i, c in enumerate(packer.counts) if c}
    closed += sum(len(p[2]) // 4 for window in packer.close() for p in window)
    assert closed == added and not packer.counts.sum()
