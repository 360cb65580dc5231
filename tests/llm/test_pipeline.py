"""The whole chain on a small table built here. The texts, labels and the credential are made up."""

import os
import random

import pytest

import corpus_pipeline
from kiln.llm import jobs
from kiln.session import fresh_path

pytestmark = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")


@pytest.fixture(scope="module")
def folder(spark):
    rng, path = random.Random(6), fresh_path(spark, "corpus")
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    rows, labels = [], []
    for i in range(300):
        bad = i % 5 == 0
        rows.append((i, " ".join(["vile rotten scum"] * 3 * bad + [word() for _ in range(30)]), f"s{i % 2}", 0))
        labels.append((i, int(bad)))
    rows += [(1000, rows[1][1], "s1", 0), (1001, None, None, 0), (1002, "", "s0", 0), (1003, "password = hunter2hunter2 " + rows[2][1][:60], "s0", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars int").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_each_stage_does_its_work(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    clean = stages["toxicity"](spark, docs, folder)
    ids = {r.doc_id for r in clean.collect()}
    assert not ids & set(range(0, 300, 5)) and len(ids & set(range(300))) > 230
    single = stages["near_duplicates"](spark, clean, folder)
    kept = {r.doc_id for r in single.collect()}
    assert 1 in kept and 1000 not in kept and len(kept & {1001, 1002}) == 1
    hidden = {r.doc_id: r for r in stages["secrets"](spark, docs, folder).collect()}
    assert "hunter2" not in hidden[1003].text and hidden[1003].n_chars == len(hidden[1003].text) and hidden[1].text == docs.where("doc_id = 1").first().text
    assert stages["mixture"](spark, docs, folder).columns == docs.columns


def test_the_chain_returns_packed_sequences(spark, folder):
    packed = corpus_pipeline.run(spark, folder).collect()
    assert packed and all(r.length > 0 for r in packed)


def test_jobs_return_a_row_per_document(spark, folder):
    for job in (jobs.repeated_passages, jobs.corpus_shards, jobs.source_mixture, jobs.fingerprint_groups, jobs.encoded_pieces):
        rows = job(spark, folder)
        assert sorted(r.doc_id for r in rows.select("doc_id").collect()) == [*range(300), 1000, 1001, 1002, 1003], job.__name__
