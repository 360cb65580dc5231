"""Exact ranked search over whole texts with ball trees of sparse vectors.

A document's score for a query is an inner product: the weights of the query's terms
times the document's share of each. Every task arranges its documents in trees whose
nodes know a centre and a radius. No document of a node scores above the centre's score
plus the radius times the query's length, so the search opens the most promising nodes
first and leaves out those that can't reach the best scores found so far.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kiln.llm.ranks import hash_slice, running_total, slices
from kiln.sources.store import stored

#: ASCII letters in lower case, digits and all bytes above 127 stay; the rest separates terms.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
_LEAF = 128
_SLACK = 1e-9


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order: runs of letters, digits and non-ASCII characters, A to Z in lower case."""
    return (text or "").encode("utf-8").translate(_LETTERS).split()


def _ranges(counts: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(counts)))


class BallTree:
    """Documents as sparse rows (``starts``, ``columns``, ``values``), halved again and again.

    A row's coordinate for a term is its value times the root of the term's weight, and a
    query's coordinate is that root, so terms that tell documents apart dominate distances.
    Queries are given as ``query_starts`` and ``query_columns``, each term once.
    """

    def __init__(self, starts: np.ndarray, columns: np.ndarray, values: np.ndarray, weights: np.ndarray,
                 query_starts: np.ndarray, query_columns: np.ndarray, leaf: int = 128):
        scale, lengths = np.sqrt(weights.astype(np.float64)), np.diff(starts)
        coordinates = values * scale[columns]
        # Similar rows get similar sketches, which decide how to halve a node; any halving is correct.
        signs = np.random.Generator(np.random.PCG64(len(weights))).choice((-1.0, 1.0), (8, len(weights)))
        sketch = np.stack([np.add.reduceat(coordinates * s[columns], starts[:-1]) for s in signs], axis=1)
        self.nodes, self.rows = [], np.arange(len(lengths))
        self._halve(0, len(lengths), sketch, leaf)

        lengths, begins = lengths[self.rows], starts[self.rows]
        self.starts = _ranges(lengths)
        take = np.repeat(begins - self.starts[:-1], lengths) + np.arange(len(columns))
        self.columns, self.values, coordinates = columns[take], values[take], coordinates[take]
        squares = np.add.reduceat(coordinates * coordinates, self.starts[:-1])
        reach = np.sqrt(np.add.reduceat(weights[query_columns].astype(np.float64), query_starts[:-1]))
        #: What no document of a node (column) can exceed for a query (row).
        self.bounds = np.empty((len(reach), len(self.nodes)))
        for at, (first, last, *_) in enumerate(self.nodes):
            span = slice(self.starts[first], self.starts[last])
            centre = np.bincount(self.columns[span], coordinates[span], len(weights)) / (last - first)
            length = centre @ centre
            along = np.add.reduceat(coordinates[span] * centre[self.columns[span]], self.starts[first:last] - self.starts[first])
            # The slack covers the rounding of these sums many times over.
            far = squares[first:last] - 2 * along + length + _SLACK * (squares[first:last] + length)
            scores = np.add.reduceat((centre * scale)[query_columns], query_starts[:-1])
            self.bounds[:, at] = (scores + reach * math.sqrt(max(0.0, far.max()))) * (1 + _SLACK) + 1

    def _halve(self, first: int, last: int, sketch: np.ndarray, leaf: int) -> int:
        """Add the node of some rows and all below it: first and last row, left and right child (-1: none)."""
        at, middle = len(self.nodes), (first + last) // 2
        self.nodes.append((first, last, -1, -1))
        if last - first > leaf:
            rows = self.rows[first:last]
            part = sketch[rows]
            self.rows[first:last] = rows[np.argsort(part[:, part.var(axis=0).argmax()], kind="stable")]
            self.nodes[at] = (first, last, self._halve(first, middle, sketch, leaf), self._halve(middle, last, sketch, leaf))
        return at

    def search(self, query: int, wanted: np.ndarray, best: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows and exact scores that may belong to a query's best.

        ``wanted`` holds the weight of every term in the query, else 0; ``best`` the highest scores
        so far, ascending, and is kept up to date.
        """
        bounds, heap, rows, scores = self.bounds[query], [(-self.bounds[query, 0], 0)], [], []
        while heap and -heap[0][0] >= best[0]:
            first, last, left, right = self.nodes[heapq.heappop(heap)[1]]
            if left >= 0:
                for child in (left, right):
                    heapq.heappush(heap, (-bounds[child], child))
                continue
            span = slice(self.starts[first], self.starts[last])
            found = np.add.reduceat(wanted[self.columns[span]] * self.values[span], self.starts[first:last] - self.starts[first])
            hits = np.flatnonzero(found >= max(1, best[0]))
            if len(hits):
                best[:] = np.sort(np.concatenate((best, found[hits])))[-len(best):]
                rows.append(self.rows[first + hits])
                scores.append(found[hits])
        if not rows:
            return self.rows[:0], self.values[:0]
        rows, scores = np.concatenate(rows), np.concatenate(scores)
        return rows[scores >= best[0]], scores[scores >= best[0]]


def _search_block(docs: DataFrame, items: list[tuple[int, list[bytes]]], key: str, text: str, k: int) -> DataFrame:
    """The best documents for some queries, given as (number, distinct terms): ``item``, ``key``, ``score``."""
    spark = docs.sparkSession
    place = {t: i for i, t in enumerate(sorted({t for _, ts in items for t in ts}))}
    known = spark.sparkContext.broadcast(place)

    def count(batches):
        places = known.value
        for batch in batches:
            keep, lengths, starts, columns, counts = [], [], [0], [], []
            for row, value in enumerate(batch.column("text")):
                words = terms(value.as_py())
                if words:
                    found = Counter(filter(places.__contains__, words))
                    keep.append(row)
                    lengths.append(len(words))
                    columns.extend(map(places.__getitem__, found))
                    counts.extend(found.values())
                    starts.append(len(columns))
            offsets = pa.array(starts, pa.int32())
            yield pa.RecordBatch.from_arrays([
                batch.column("key").take(pa.array(keep, pa.int64())), pa.array(lengths, pa.int64()),
                pa.ListArray.from_arrays(offsets, pa.array(columns, pa.int32())),
                pa.ListArray.from_arrays(offsets, pa.array(counts, pa.int64()))], names=["key", "n", "terms", "counts"])

    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = source.schema["key"].dataType.simpleString()
    counted = stored(source.mapInArrow(count, f"key {kind}, n long, terms array<int>, counts array<long>"), "term_counts")
    n_docs, n_terms = counted.agg(F.count(F.lit(1)), F.sum("n")).first()
    # One number per term of these queries.
    holding = np.zeros(len(place), dtype=np.int64)
    for term, n in counted.select(F.explode("terms").alias("t")).groupBy("t").count().collect():
        holding[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in holding], dtype=np.int64)
    found = [(number, [place[t] for t in ts]) for number, ts in items if ts]
    numbers = np.array([number for number, _ in found])
    query_starts, query_columns = _ranges(np.array([len(ts) for _, ts in found])), np.array([t for _, ts in found for t in ts])
    index = spark.sparkContext.broadcast((weights, numbers, query_starts, query_columns))

    def search(batches):
        weights, numbers, query_starts, query_columns = index.value
        best = np.zeros((len(numbers), k), dtype=np.int64)
        wanted = np.zeros(len(weights), dtype=np.int64)
        for batch in batches:
            lists, n = batch.column("terms"), batch.column("n").to_numpy()
            lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
            some = np.flatnonzero(lengths)
            if not len(some):
                continue
            columns, counts = lists.flatten().to_numpy(), batch.column("counts").flatten().to_numpy()
            mean = np.repeat(10 + (90 * n * n_docs) // n_terms, lengths)
            tree = BallTree(_ranges(lengths[some]), columns, 1_000_000_000 * counts // (1000 * counts + 8 * mean), weights,
                            query_starts, query_columns)
            found = []
            for i in np.flatnonzero(tree.bounds[:, 0] >= best[:, 0]):
                own = query_columns[query_starts[i]:query_starts[i + 1]]
                wanted[own] = weights[own]
                rows, scores = tree.search(i, wanted, best[i])
                wanted[own] = 0
                hits = pa.table({"item": np.full(len(rows), numbers[i]), "key": batch.column("key").take(pa.array(some[rows])), "score": scores})
                if len(rows) > k:  # Equal scores; the first keys win.
                    hits = hits.take(pc.sort_indices(hits, [("score", "descending"), ("key", "ascending")])[:k])
                found.append(hits)
            if found:
                yield from pa.concat_tables(found).combine_chunks().to_batches()

    return counted.mapInArrow(search, f"item long, key {kind}, score long")


def ranked_search(docs: DataFrame, queries: DataFrame, k: int = 10, key: str = "doc_id", query: str = "item_id", text: str = "text",
                  block_terms: int = 1 << 19) -> DataFrame:
    """The ``k`` best-scoring documents of every query: ``query``, ``rank`` (from 1), ``key`` and ``score``.

    Both tables have a ``text``. With N documents that have terms, L terms in all of them and df documents
    holding a term, the term weighs ``floor(1000 * ln((2N + 2) / (2df + 1)))``. It adds that weight times
    ``10**9 * tf // (1000 * tf + 8m)`` to a document that holds it tf times, where m is 10 plus 90 times
    the document's length over the mean length, rounded down.

    Equal scores rank by key, null keys last; documents that score 0 are left out. Repeated rows are
    documents of their own. Texts of one query id count as one text, and a null id is an id. Null and
    empty texts have no terms and match nothing. Queries are searched in blocks of about
    ``block_terms`` terms, which bounds what every task must hold.
    """
    spark = docs.sparkSession

    def distinct_terms(batches):
        for batch in batches:
            found = [sorted(set(terms(t.as_py()))) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("item"), pa.array(found, pa.list_(pa.binary()))], names=["item", "terms"])

    source = queries.select(F.col(query).alias("item"), F.col(text).alias("text"))
    kind = source.schema["item"].dataType.simpleString()
    items = source.mapInArrow(distinct_terms, f"item {kind}, terms array<binary>").groupBy("item").agg(
        F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms")).withColumn("size", F.size("terms"))
    items = items.withColumn("spot", F.xxhash64("item"))
    items = stored(running_total(items, hash_slice("spot", slices(spark)), ["spot", "item"], "size").select(
        "item", "terms", F.floor(F.col("before") / block_terms).alias("block"), F.monotonically_increasing_id().alias("number")), "queries")
    found = []
    for (block,) in items.select("block").distinct().orderBy("block").collect():
        rows = items.where(F.col("block") == block).select("number", "terms").collect()
        found.append(stored(_search_block(docs, [(r.number, [bytes(t) for t in r.terms]) for r in rows], key, text, k), "hits"))
    if not found:
        return spark.createDataFrame([], f"{query} {kind}, rank int, {key} {docs.schema[key].dataType.simpleString()}, score long")
    hits = found[0]
    for more in found[1:]:
        hits = hits.unionByName(more)
    order = Window.partitionBy("number").orderBy(F.col("score").desc(), F.col("key").asc_nulls_last())
    ranked = hits.withColumnRenamed("item", "number").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.join(items.select("number", "item"), "number").select(
        F.col("item").alias(query), F.col("rank").cast("int").alias("rank"), F.col("key").alias(key), "score")
