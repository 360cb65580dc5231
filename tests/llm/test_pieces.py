import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from kiln.llm.pieces import PieceEncoder, decode_documents, encode_documents

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
pytestmark = pytest.mark.skipif(not os.path.exists(MODEL), reason="TOKENIZER_DIR holds no SentencePiece model")

if os.path.exists(MODEL):
    LIBRARY, OWN = SentencePieceProcessor(model_file=MODEL), PieceEncoder(MODEL)
    PIECES = [LIBRARY.id_to_piece(i) for i in range(LIBRARY.get_piece_size())]


@settings(max_examples=500, deadline=None)
@given(st.one_of(st.text(max_size=80), st.text("aehinorst \n\0é的😀　", max_size=60),
                 st.lists(st.sampled_from(PIECES if os.path.exists(MODEL) else [""]), max_size=10).map("".join)))
def test_same_ids_as_the_library(text):
    assert OWN.encode(text) == LIBRARY.encode(text)


def test_runs_of_one_character_and_long_words():
    for n in range(80):
        for text in (" " * n, "a" + " " * n + "x", "a" * n, "-=" * n, "\n" * n):
            assert OWN.encode(text) == LIBRARY.encode(text)
    for text in ("onintheration" * 5000, "的" * 50_000, " " * 50_000 + "a"):
        assert OWN.encode(text) == LIBRARY.encode(text)


def test_documents_round_trip(spark):
    texts = [None, "", "  two  spaces ", "Ωμ 😀\ttab\n", "word " * 30_000, "same", "same", "<s> </s> <0x0A>"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'old' AS decoded", "1 AS piece_ids")
    rows = decode_documents(encode_documents(docs, MODEL), MODEL).collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = LIBRARY.encode(texts[r.doc_id] or "", add_eos=True)
        assert r.piece_ids == want and r.decoded == LIBRARY.decode(want) and r.decoded == (texts[r.doc_id] or "")
    once = encode_documents(docs, MODEL, decoded="decoded")
    assert sorted(once.select("doc_id", "decoded", "piece_ids").collect()) == sorted((r.doc_id, r.decoded, r.piece_ids) for r in rows)
    assert encode_documents(docs.where("false"), MODEL).count() == 0
