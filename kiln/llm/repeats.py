"""Remove passages that an earlier document already contains.

A passage counts as repeated when a run of at least ``span`` consecutive words
also stands in a document with a smaller id. The search uses fixed-block
anchors: every document is cut into non-overlapping blocks of half a span, and
every rolling window of that length, in any document, is looked up among them.
Any repeated span covers a whole block of its other copy, so no repeat is
missed, whatever the alignment. Around each hit the full spans are then
compared, which extends it to the maximal exact repeat.

Windows travel as packed numpy arrays dealt out by hash, about six bytes a
word. Each task first settles what it can see alone and sends every distinct
window once, so a passage shared by a third of all documents adds one record
per task to the busiest bucket, not one per document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.llm.words import WordBatch, pieces, windows

CHUNK_WORDS = 4_000_000
_PARTS = "bucket int, chunk long, kind int, hashes binary, places binary, ids binary, keys binary"


def _planes(values: np.ndarray) -> bytes:
    """Bytes of an array with equal significance side by side, which compress well."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def _values(data: bytes, dtype: str) -> np.ndarray:
    width = np.dtype(dtype).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).view(dtype).ravel()


def _buckets(hashes: np.ndarray, n: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(n) >> np.uint64(32)).astype(np.int64)


def _groups(ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First position of each run of equal values, and the run number of each entry."""
    fresh = np.ones(len(ordered), dtype=bool)
    fresh[1:] = ordered[1:] != ordered[:-1]
    return np.flatnonzero(fresh), np.cumsum(fresh) - 1


def _rows(frames: Iterable[pd.DataFrame], *columns: str) -> Iterator[tuple]:
    for frame in frames:
        yield from zip(zip(*(frame[c] for c in columns)), frame["text"])


def _hashed(rows: Iterator, length: int, limit: int) -> Iterator[tuple]:
    """Chunks of documents: their keys, the first window of each and all window hashes.

    A document's last ``length - 1`` words start no window, so windows never
    reach into the next document.
    """
    keys, counts, hashes, held = [], [], [], 0
    for names, texts in pieces(rows):
        batch = WordBatch(texts)
        rolled = windows(batch.hashes(), length)
        sizes = np.maximum(np.diff(batch.first) - length + 1, 0)
        begins = batch.first[:-1]
        inside = np.arange(sizes.sum()) + np.repeat(begins - np.cumsum(sizes) + sizes, sizes)
        keys += names
        counts.append(sizes)
        hashes.append(rolled[inside])
        held += len(inside)
        if held >= limit:
            yield keys, np.concatenate(counts), np.concatenate(hashes)
            keys, counts, hashes, held = [], [], [], 0
    if keys:
        yield keys, np.concatenate(counts), np.concatenate(hashes)


def _anchor_parts(block: int, n_buckets: int):
    """Map task: each distinct rolling window once, marked where it is a reference block."""

    def run(frames):
        from pyspark import TaskContext

        task = TaskContext.get().partitionId()
        serial = task << 24
        for keys, sizes, hashes in _hashed(_rows(frames, "doc_id", "row_key"), block, CHUNK_WORDS):
            firsts = np.cumsum(sizes) - sizes
            aligned = (np.arange(len(hashes)) - np.repeat(firsts, sizes)) % block == 0
            order = np.argsort(hashes, kind="stable")
            starts, run_of = _groups(hashes[order])
            lengths = np.diff(np.append(starts, len(order)))
            known = np.sort(order[lengths[run_of] > 1])
            reference = np.logical_or.reduceat(aligned[order], starts) if len(starts) else aligned
            sent, places = hashes[order[starts]], order[starts].astype(np.uint32)
            ids, row_keys = (np.array(x, dtype=np.int64) for x in zip(*keys))
            # Tables of chunks are dealt out evenly, whatever the number of buckets.
            out = [((task + serial - (task << 24)) % n_buckets, serial, 2, _planes(firsts.astype(np.int64)), _planes(known.astype(np.uint32)),
                    _planes(ids), _planes(row_keys))]
            cuts = np.searchsorted(_buckets(sent, n_buckets), np.arange(n_buckets + 1))
            for b in range(n_buckets):
                part = slice(cuts[b], cuts[b + 1])
                for kind in (0, 1):
                    pick = reference[part] == bool(kind)
                    if pick.any():
                        out.append((b, serial, kind, _planes(sent[part][pick].astype(np.uint32)),
                                    _planes(places[part][pick]), None, None))
            yield pd.DataFrame(out, columns=["bucket", "chunk", "kind", "hashes", "places", "ids", "keys"])
            serial += 1

    return run


def _match_anchors(frame: pd.DataFrame) -> pd.DataFrame:
    """One bucket of windows: those that equal a reference block of another chunk."""
    tables, parts = frame[frame.kind == 2], frame[frame.kind < 2]
    if not len(parts):
        return tables
    tags = [_values(x, "<u4") for x in parts.hashes]
    places = np.concatenate([_values(x, "<u4") for x in parts.places])
    counts = [len(x) for x in tags]
    owner = np.repeat(np.arange(len(parts)), counts)
    reference = np.repeat(parts.kind.to_numpy() == 1, counts)
    tags = np.concatenate(tags)
    order = np.argsort(tags, kind="stable")
    starts, run_of = _groups(tags[order])
    lengths = np.diff(np.append(starts, len(order)))
    hit = order[((lengths > 1) & np.logical_or.reduceat(reference[order], starts))[run_of]]
    hit = hit[np.argsort(owner[hit], kind="stable")]
    begins, _ = _groups(owner[hit])
    chunks = parts.chunk.to_numpy()
    out = [(-1, chunks[owner[part[0]]], 0, None, _planes(places[part]), None, None)
           for part in np.split(hit, begins[1:]) if len(part)]
    return pd.concat([tables, pd.DataFrame(out, columns=frame.columns)]) if out else tables


def _by_document(frame: pd.DataFrame) -> pd.DataFrame:
    """All hits of one chunk, as word positions within their documents."""
    table = frame[frame.kind == 2].iloc[0]
    firsts, keys = _values(table.hashes, "<i8"), _values(table["keys"], "<i8")
    places = np.unique(np.concatenate([_values(x, "<u4") for x in frame.places])).astype(np.int64)
    owner = np.searchsorted(firsts, places, side="right") - 1
    return _split(keys[owner], places - firsts[owner], "hits")


def _split(keys: np.ndarray, places: np.ndarray, name: str) -> pd.DataFrame:
    """One row per key with its places packed; equal keys stand side by side."""
    begins, _ = _groups(keys)
    packed = [_planes(part.astype(np.uint32)) for part in np.split(places, begins[1:])] if len(keys) else []
    return pd.DataFrame({"row_key": keys[begins], name: packed})


def _dealt(keys: np.ndarray, places: np.ndarray, n_buckets: int) -> Iterator[tuple]:
    """Repeats found in one task, packed into one row per bucket of documents."""
    bucket = keys % n_buckets
    order = np.argsort(bucket, kind="stable")
    begins, _ = _groups(bucket[order])
    for part in np.split(order, begins[1:]) if len(order) else []:
        yield int(bucket[part[0]]), _planes(keys[part]), _planes(places[part].astype(np.uint32))


def _span_parts(span: int, block: int, n_buckets: int):
    """Map task: full spans around the hits. Of equal ones only those of the
    smallest document stay open; the others are repeats already."""

    def settle(hashes, ids, keys, places):
        hashes, ids, keys, places = (np.concatenate(x) for x in (hashes, ids, keys, places))
        order = np.lexsort((ids, hashes))
        starts, run_of = _groups(hashes[order])
        repeated = np.zeros(len(order), dtype=bool)
        repeated[order] = ids[order] > ids[order[starts]][run_of]
        out = [(b, 2, None, None, *packed, None) for b, *packed in _dealt(keys[repeated], places[repeated], n_buckets)]
        open_ = np.flatnonzero(~repeated)
        bucket = _buckets(hashes[open_], n_buckets)
        open_ = open_[np.argsort(bucket, kind="stable")]
        cuts = np.searchsorted(np.sort(bucket), np.arange(n_buckets + 1))
        for b in np.flatnonzero(np.diff(cuts)):
            part = open_[cuts[b]:cuts[b + 1]]
            # Spans of one document stand side by side, so its id and key are sent once.
            begins, _ = _groups(keys[part])
            sizes = np.diff(np.append(begins, len(part))).astype(np.uint32)
            out.append((b, 0, _planes(hashes[part]), _planes(ids[part][begins]), _planes(keys[part][begins]), _planes(places[part]),
                        _planes(sizes)))
        return pd.DataFrame(out, columns=["bucket", "kind", "hashes", "ids", "keys", "places", "sizes"])

    def run(frames):
        held, size = ([], [], [], []), 0
        for names, texts in pieces(_rows(frames, "doc_id", "row_key", "hits")):
            batch = WordBatch(texts)
            rolled = windows(batch.hashes(), span)
            for (doc_id, key, hits), first, end in zip(names, batch.first, batch.first[1:]):
                n = end - first - span + 1
                if n <= 0:
                    continue
                hits = _values(hits, "<u4").astype(np.int64)
                edges = np.zeros(n + 1, dtype=np.int64)
                np.add.at(edges, np.clip(hits - (span - block), 0, n), 1)
                np.add.at(edges, np.minimum(hits + 1, n), -1)
                places = np.flatnonzero(np.cumsum(edges[:-1]))
                for kept, new in zip(held, (rolled[first + places], np.full(len(places), doc_id),
                                            np.full(len(places), key), places.astype(np.uint32))):
                    kept.append(new)
                size += len(places)
            if size >= CHUNK_WORDS // 4:
                yield settle(*held)
                held, size = ([], [], [], []), 0
        if size:
            yield settle(*held)

    return run


def _match_spans(n_buckets: int):
    def run(frame: pd.DataFrame) -> pd.DataFrame:
        """One bucket of spans: those that also start in a document with a smaller id."""
        done, parts = frame[frame.kind == 2], frame[frame.kind == 0]
        out = list(zip(done.bucket, done["keys"], done.places))
        if len(parts):
            hashes, ids, keys, places, sizes = (np.concatenate([_values(x, kind) for x in parts[c]]) for c, kind in (
                ("hashes", "<u8"), ("ids", "<i8"), ("keys", "<i8"), ("places", "<u4"), ("sizes", "<u4")))
            ids, keys = np.repeat(ids, sizes), np.repeat(keys, sizes)
            order = np.lexsort((ids, hashes))
            starts, run_of = _groups(hashes[order])
            later = order[ids[order] > ids[order[starts]][run_of]]
            out += _dealt(keys[later], places[later], n_buckets)
        return pd.DataFrame(out, columns=["bucket", "keys", "places"])

    return run


def _merge(frame: pd.DataFrame) -> pd.DataFrame:
    """All repeats of one bucket of documents, as one row per document."""
    keys, places = (np.concatenate([_values(x, kind) for x in frame[c]]) for c, kind in (("keys", "<i8"), ("places", "<u4")))
    order = np.argsort(keys, kind="stable")
    return _split(keys[order], places[order], "repeats")


def _cut(span: int):
    def kept(text, repeats):
        words = (text or "").encode("utf-8").split()
        if repeats is None:
            return len(words), 0, b" ".join(words).decode("utf-8")
        edges = np.zeros(len(words) + 1, dtype=np.int64)
        places = _values(repeats, "<u4").astype(np.int64)
        np.add.at(edges, places, 1)
        np.add.at(edges, places + span, -1)
        keep = np.cumsum(edges[:-1]) == 0
        return len(words), int(len(words) - keep.sum()), b" ".join(compress(words, keep)).decode("utf-8")

    def run(frames):
        for frame in frames:
            rows = [kept(*row) for row in zip(frame.text, frame.repeats)]
            yield pd.concat([frame[["doc_id"]], pd.DataFrame(rows, columns=["n_words", "n_removed", "kept_text"])], axis=1)

    return run


def remove_repeats(docs: DataFrame, span: int = 50) -> DataFrame:
    """Each document without the words that a run of ``span`` words shares with
    a document of smaller ``doc_id``.

    Takes ``doc_id`` (long) and ``text``; other columns are ignored. Returns
    ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text``, the kept words
    joined by one space. All comparisons use the texts as given, not what is
    left of them. A null or empty text has no words. Rows with equal ids don't
    count as earlier than one another, and a row without an id keeps its text
    and removes none. Every input row gives one output row.
    """
    block = span // 2
    n_buckets = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select(F.col("doc_id").cast("long"), "text").withColumn("row_key", F.xxhash64("doc_id", "text"))
    known = docs.where("doc_id is not null and text is not null")
    hits = (known.mapInPandas(_anchor_parts(block, n_buckets), _PARTS)
            .groupBy("bucket").applyInPandas(_match_anchors, _PARTS)
            .groupBy("chunk").applyInPandas(_by_document, "row_key long, hits binary"))
    hits = hits.groupBy("row_key").agg(F.first("hits").alias("hits"))
    # Both joins take the same columns of all documents, so Spark shuffles the texts once.
    repeats = (docs.join(hits, "row_key")
               .mapInPandas(_span_parts(span, block, n_buckets),
                            "bucket int, kind int, hashes binary, ids binary, keys binary, places binary, sizes binary")
               .groupBy("bucket").applyInPandas(_match_spans(n_buckets), "bucket int, keys binary, places binary")
               .groupBy("bucket").applyInPandas(_merge, "row_key long, repeats binary"))
    return docs.join(repeats, "row_key", "left").mapInPandas(
        _cut(span), "doc_id long, n_words long, n_removed long, kept_text string")
