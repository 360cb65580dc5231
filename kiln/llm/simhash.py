"""Near duplicates by SimHash fingerprints.

A fingerprint has a bit set where more than half of a text's shingle hashes
have it. Texts link when their fingerprints differ in few bits.

Candidates come from pigeonholes: with the 64 bits in six blocks, three flipped
bits leave three blocks equal, so every pair to be found shares one of twenty
keys of 32 bits; keys that very many share are made finer. Distances to a table of reference fingerprints then discard
most candidates, since two fingerprints within ``d`` bits of each other differ
by at most ``d`` in their distance to any third. What is left is verified.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.llm.groups import Forest, connected_components, whole_groups
from kiln.sources.store import stored
from kiln.llm.words import pieces

SEED = 42
#: Fingerprints that may share a key before finer keys divide them.
GROUP_ROWS = 50_000
PIVOTS = np.random.Generator(np.random.PCG64(3)).integers(0, 1 << 64, 24, dtype=np.uint64)


def fingerprints(texts: list[str | None], shingle: int = 3) -> np.ndarray:
    """One 64-bit fingerprint per text; a text without words has fingerprint zero."""
    split = [(t or "").encode("utf-8").lower().split() for t in texts]
    counts = np.array([len(words) for words in split])
    words = [w for part in split for w in part]
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    begins = np.concatenate(([0], ends[:-1] + 1)) if len(words) else ends
    # A text of fewer words than a shingle is one shingle.
    width = np.minimum(counts, shingle)
    sizes = np.where(counts > 0, counts - width + 1, 0)
    firsts = np.cumsum(counts) - counts
    starts = np.arange(sizes.sum()) + np.repeat(firsts - np.cumsum(sizes) + sizes, sizes)
    stops = starts + np.repeat(width, sizes) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[a:b], SEED) for a, b in zip(begins[starts].tolist(), ends[stops].tolist())),
                         np.uint64, len(starts))
    result = np.zeros(len(texts), dtype=np.uint64)
    filled = np.flatnonzero(sizes)
    if len(filled):
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones = np.add.reduceat(bits, (np.cumsum(sizes) - sizes)[filled], axis=0, dtype=np.int32)
        result[filled] = np.packbits(2 * ones > sizes[filled, None], axis=1, bitorder="little").view(np.uint64).ravel()
    return result


def _fingerprint_rows(shingle: int):
    def run(frames):
        for frame in frames:
            for ids, texts in pieces(zip(frame.doc_id, frame.text)):
                yield pd.DataFrame({"doc_id": pd.array(ids, dtype="Int64"), "fingerprint": fingerprints(texts, shingle).view(np.int64)})

    return run


def _masks(distance: int, bits: Sequence[int] = range(64)) -> list[int]:
    """Masks over ``bits`` of which any two fingerprints that differ in at most ``distance`` of them agree on one."""
    blocks = [sum(1 << int(b) for b in part) for part in np.array_split(bits, max(1, 2 * distance))]
    return [sum(chosen) for chosen in combinations(blocks, max(1, len(blocks) - distance))]


def _finer(mask: int, distance: int) -> list[int]:
    """Masks that also hold half of the bits that ``mask`` leaves out, and find the same pairs together."""
    return [mask | more for more in _masks(distance, [b for b in range(64) if not mask >> b & 1])]


def _signed(masks: list[int]) -> Column:
    return F.array(*[F.lit(m - (1 << 64) if m >> 63 else m).cast("long") for m in masks])


def _keyed(prints: DataFrame, distance: int, group_rows: int) -> DataFrame:
    """Every fingerprint once per key under which its near ones are found.

    A key that more than ``group_rows`` fingerprints share is replaced by finer
    ones. For up to three bits these fix at least 46 of the 64, so that at most
    262,144 different fingerprints can meet in one group, however large the corpus is.
    """
    masks = _masks(distance)
    keyed = prints.select("node", "fingerprint", F.posexplode(_signed(masks)).alias("place", "mask")).withColumn(
        "key", F.xxhash64("place", F.col("fingerprint").bitwiseAND(F.col("mask"))))
    crowded = stored(keyed.groupBy("key").count().where(F.col("count") > group_rows).select("key", F.lit(True).alias("crowded")),
                     "crowded_keys")
    finer = F.array(*[_signed(_finer(m, distance)) for m in masks])
    keys = F.when(F.col("crowded"), F.transform(
        F.get(finer, F.col("place")), lambda m: F.xxhash64("key", m, F.col("fingerprint").bitwiseAND(m)))).otherwise(F.array("key"))
    return keyed.join(crowded, "key", "left").select("node", "fingerprint", F.explode(keys).alias("key"))


def _near_pairs(distance: int):
    """Links within runs of equal keys, as a spanning forest: a group never gives all its pairs."""

    def run(frames):
        for frame in whole_groups(frames, "key"):
            keys, nodes = frame.key.to_numpy(), frame.node.to_numpy()
            prints = frame.fingerprint.to_numpy().view(np.uint64)
            group = np.cumsum(np.concatenate(([0], keys[1:] != keys[:-1])))
            table = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
            forest, left, gap = Forest(len(keys)), np.arange(len(keys)), 1
            while True:
                left = left[left + gap < len(keys)]
                left = left[group[left] == group[left + gap]]
                if not len(left):
                    break
                roots = forest.roots()
                # A group in one piece needs no further comparisons.
                split = np.zeros(group[-1] + 1, dtype=bool)
                split[group[roots != roots[np.searchsorted(group, group)]]] = True
                left = left[split[group[left]]]
                open_ = left[roots[left] != roots[left + gap]]
                open_ = open_[np.abs(table[open_] - table[open_ + gap]).max(axis=1, initial=0) <= distance]
                open_ = open_[np.bitwise_count(prints[open_] ^ prints[open_ + gap]) <= distance]
                forest.link(open_, open_ + gap)
                gap += 1
            roots = forest.roots()
            linked = np.flatnonzero(roots != np.arange(len(roots)))
            yield pd.DataFrame({"a": nodes[linked], "b": nodes[roots[linked]]})

    return run


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3, group_rows: int = GROUP_ROWS) -> DataFrame:
    """The fingerprint and the group of near duplicates of every document.

    Takes ``doc_id`` (long) and ``text``; other columns are ignored. Returns
    ``doc_id``, ``fingerprint`` (long, the 64 bits) and ``component_id``, the
    smallest id that links of at most ``distance`` differing bits lead to. Null
    and empty texts share fingerprint zero and so form one group. Rows with
    equal ids count as one document; a row without an id has no group.
    """
    rows = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        _fingerprint_rows(shingle), "doc_id long, fingerprint long"), "fingerprints")
    prints = rows.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    keyed = _keyed(prints, distance, group_rows)
    edges = keyed.repartition("key").sortWithinPartitions("key").mapInPandas(_near_pairs(distance), "a long, b long")
    # Ids that stand at several texts tie their groups together; there are few, so no large group is joined here.
    several = rows.groupBy("doc_id").agg(F.min("fingerprint").alias("a"), F.max("fingerprint").alias("b")).where("a != b")
    repeated = rows.join(several.select("doc_id"), "doc_id").join(prints, "fingerprint").selectExpr("doc_id a", "node b")
    found = connected_components(edges.unionByName(repeated))
    groups = prints.join(found, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return (rows.join(groups, "fingerprint", "left")
            .select("doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")))


def one_of_each_group(docs: DataFrame, **options) -> DataFrame:
    """The documents that are the first of their group, with the columns of ``docs``.

    Rows that repeat an id and its text count once. Where an id stands at different texts, none
    of them is dropped for the others. Documents without an id all stay.
    """
    later = near_duplicates(docs, **options).where("doc_id != component_id").select("doc_id").distinct()
    alone = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())
    return (docs.join(later, "doc_id", "left_anti").select(*docs.columns).withColumns({"alone_": alone, "text_": F.xxhash64("text")})
            .dropDuplicates(["doc_id", "text_", "alone_"]).drop("alone_", "text_"))
