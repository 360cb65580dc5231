"""Jobs over a folder of corpus tables, each a function of ``(spark, folder)``.

They run the operators of this package with their production settings and
return small checkable rows: digests and counts in place of texts and tokens.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.mixture import mixture
from kiln.llm.neighbours import nearest_neighbours
from kiln.llm.packing import pack_documents
from kiln.llm.pieces import encode_documents
from kiln.llm.ranked_search import ranked_search
from kiln.llm.repeats import remove_repeats
from kiln.llm.secret_scan import KINDS, find_secrets, spans_text
from kiln.llm.secret_scan import fit as fit_secrets
from kiln.llm.shards import stratified_shards
from kiln.llm.simhash import near_duplicates
from kiln.llm.toxicity import fit as fit_toxicity
from kiln.llm.toxicity import score_documents
from kiln.llm.vector_duplicates import near_vectors
from kiln.llm.warc import read_archives, write_archives
from kiln.llm.whitening import whitened
from kiln.session import fresh_path
from kiln.sources.tables import read_table


def word_vocabulary() -> str:
    """The word-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many words repeat 50-word runs of earlier documents, and a digest of the rest."""
    kept = remove_repeats(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def corpus_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards with equal row counts and the same mixture of sources."""
    return stratified_shards(read_table(spark, folder, "documents"), 8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of 150% of the corpus takes from each document."""
    return mixture(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")


def duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings of equal label that nearly point the same way."""
    return near_vectors(read_table(spark, folder, "embeddings"), 0.98)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens lie in sequences of 4096."""
    packed = pack_documents(read_table(spark, folder, "documents"), word_vocabulary(), 4096)
    return packed.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprints and the groups of documents that they link."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle=3, distance=3).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC archives, then list the records read back from them."""
    archives = fresh_path(spark, "llm", "archives")
    write_archives(read_table(spark, folder, "pages"), archives)
    return read_archives(spark, archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def held_out() -> Column:
    """A fifth of all documents, set apart to test classifiers on."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, by a classifier that saw no held-out label."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = fit_toxicity(docs, labels.where(~held_out()))
    return score_documents(docs, model).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets found in every document, by kind and by place."""
    docs = read_table(spark, folder, "documents")
    found = find_secrets(docs, fit_secrets(docs))
    of_kind = lambda kind: F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("findings", lambda f: f["kind"].isin(*KINDS))
    return found.select("doc_id", *map(of_kind, KINDS), F.sha2(spans_text(base), 256).alias("base_sha256"),
                        spans_text(F.col("findings")).alias("spans"))


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, 5)


def piece_vocabulary() -> str:
    """The SentencePiece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text decoded from them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return encode_documents(docs, piece_vocabulary(), decoded="decoded").select(
        "doc_id", F.size("piece_ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("piece_ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's eight strongest whitened components, one row each."""
    rows = whitened(read_table(spark, folder, "embeddings"), "vec_id", "embedding", 8)
    parts = F.arrays_zip("whitened", "explained")
    return rows.select("vec_id", "n", F.col("deviation").try_cast("long").alias("deviation"), "identity_error", F.posexplode(parts)).select(
        "vec_id", (F.col("pos") + 1).alias("component"), "n", "deviation", "col.whitened", "col.explained", "identity_error")


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), 10)
