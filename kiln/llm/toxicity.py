"""Score texts for toxicity with a linear classifier on character n-grams.

Each n-gram counts once per text, scaled by its naive Bayes log-count ratio:
how much more often toxic texts hold it than others. A logistic regression on
these features then learns how far to trust each ratio.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.sources.store import stored
from kiln.llm.words import mix, pieces

ORDERS = (3, 4, 5)
BITS = 20
_FIT_TASKS = 8
#: Ranges of buckets that are counted apart.
_RANGES = 16


@dataclass
class ToxicityModel:
    """A weight per n-gram bucket; most are zero."""

    weights: np.ndarray
    bias: float


def _present(texts: list[str | None], wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text and bucket of every wanted character n-gram, each bucket once per text.

    Texts are lower-cased and set apart by spaces, so none sees its neighbour.
    """
    gap = " " * max(ORDERS)
    lowered = [" " + (t or "").lower() + gap for t in texts]
    codes = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    ends, rolled, found = np.cumsum([len(t) for t in lowered]), codes, []
    for order in range(2, max(ORDERS) + 1):
        rolled = rolled[:-1] * np.uint64(0x9E3779B97F4A7C15) + codes[order - 1:]
        if order in ORDERS:
            bucket = (mix(rolled + np.uint64(order)) >> np.uint64(64 - BITS)).astype(np.int64)
            hits = np.flatnonzero(wanted[bucket])
            owner = np.searchsorted(ends, hits, side="right")
            found.append((owner << BITS | bucket[hits])[hits + order <= ends[owner]])
    found = np.sort(np.concatenate(found))
    found = found[np.diff(found, prepend=-1) > 0]
    return found >> BITS, found & ((1 << BITS) - 1)


def _document_counts(frames):
    """How many toxic and other texts of a task hold each bucket, by range of buckets."""
    counts, every = np.zeros((2, 1 << BITS), dtype=np.int32), np.ones(1 << BITS, dtype=bool)
    for frame in frames:
        for labels, texts in pieces(zip(frame.label, frame.text)):
            owner, bucket = _present(texts, every)
            toxic = np.array(labels)[owner] == 1
            for row, keep in enumerate((~toxic, toxic)):
                counts[row] += np.bincount(bucket[keep], minlength=1 << BITS).astype(np.int32)
    if counts.any():
        yield pd.DataFrame({"part": range(_RANGES), "counts": [part.tobytes() for part in np.split(counts, _RANGES, axis=1)]})


def telling_buckets(labelled: DataFrame, clean_texts: int, toxic_texts: int, certainty: float) -> DataFrame:
    """The n-gram buckets whose log-count ratio lies at least ``certainty`` standard errors from zero: ``bucket``, ``ratio``.

    Counts are added up on the executors, range by range; only these buckets are left for the driver.
    """

    def compared(key, rows):
        clean, toxic = 1 + sum(np.frombuffer(c, np.int32).reshape(2, -1).astype(np.int64) for c in rows.counts)
        ratio = np.log(toxic / (toxic_texts + 2)) - np.log(clean / (clean_texts + 2))
        kept = np.flatnonzero(np.abs(ratio) >= certainty * np.sqrt(1 / toxic + 1 / clean))
        return pd.DataFrame({"bucket": kept + key[0] * len(ratio), "ratio": ratio[kept]})

    return labelled.mapInPandas(_document_counts, "part int, counts binary").groupBy("part").applyInPandas(compared, "bucket long, ratio double")


def _logistic(texts: list[np.ndarray], ratio: np.ndarray, labels: np.ndarray, penalty: float, steps: int) -> np.ndarray:
    """Regularised logistic regression by Adam over all texts; returns a weight per feature, the last one without penalty.

    A text is an array of its features, whose values are their ``ratio``. Texts
    are gone through in parts, so that little is held beside them.
    """
    sizes = np.array([len(x) for x in texts])
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) >> 21)) + 1
    parts = [(np.concatenate(own), n, np.cumsum(n) - n, y) for own, n, y in
             ((texts[i:j], sizes[i:j], labels[i:j]) for i, j in zip([0, *cuts], [*cuts, len(texts)]))]
    texts.clear()
    weights, moment, spread = (np.zeros(len(ratio)) for _ in range(3))
    for step in range(1, steps + 1):
        scaled, slope = weights * ratio, np.zeros(len(ratio))
        for columns, n, firsts, y in parts:
            error = 1 / (1 + np.exp(-np.clip(np.add.reduceat(scaled[columns], firsts), -30, 30))) - y
            slope += np.bincount(columns, np.repeat(error, n), len(ratio))
        slope = (slope * ratio + penalty * np.append(weights[:-1], 0)) / len(labels)
        moment, spread = 0.9 * moment + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
        weights -= 0.05 * moment / (1 - 0.9 ** step) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-9)
    return weights


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = 10_000, certainty: float = 3.0, penalty: float = 1.0,
        steps: int = 200) -> ToxicityModel:
    """Learn from ``labels`` (``doc_id``, ``toxic`` 0 or 1) and the texts of ``docs``.

    At most about ``max_rows`` labelled texts are used, chosen by a hash of the
    id. Every n-gram bucket whose log-count ratio lies at least ``certainty``
    standard errors from zero is a feature, however many these are.
    Labels that are null or lack a text are left out. Without examples of
    both kinds the model gives every text the share of toxic labels.
    """
    labels = labels.where("doc_id is not null and toxic in (0, 1)").selectExpr("cast(doc_id as long) doc_id", "cast(toxic as int) label")
    total = labels.count()
    few = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < 1_000_003 * max_rows / max(total, 1)
    # The chosen labels are bounded by max_rows, so the texts need no shuffle.
    chosen = stored(docs.select("doc_id", "text").join(F.broadcast(labels.where(few)), "doc_id").select("text", "label")
                    .repartition(_FIT_TASKS), "toxicity_sample")
    sizes = {r.label: r["count"] for r in chosen.groupBy("label").count().collect()}
    if len(sizes) < 2:
        share = np.clip(sizes.get(1, 0) / max(1, sum(sizes.values())), 1e-6, 1 - 1e-6)
        return ToxicityModel(np.zeros(1 << BITS, dtype=np.float32), float(np.log(share / (1 - share))))
    telling = telling_buckets(chosen, sizes[0], sizes[1], certainty).toPandas().sort_values("bucket")
    kept, ratio = telling.bucket.to_numpy(), telling.ratio.to_numpy()
    wanted = np.zeros(1 << BITS, dtype=bool)
    wanted[kept] = True

    def sparse(frames):
        for frame in frames:
            for marks, texts in pieces(zip(frame.label, frame.text)):
                owner, bucket = _present(texts, wanted)
                cuts = np.searchsorted(owner, np.arange(1, len(texts)))
                yield pd.DataFrame({"label": marks, "buckets": [b.astype(np.int32).tobytes() for b in np.split(bucket, cuts)]})

    examples = chosen.mapInPandas(sparse, "label int, buckets binary").toPandas()
    # The constant feature of every text comes last.
    place = np.cumsum(wanted, dtype=np.int32) - 1
    parts = [np.append(place[np.frombuffer(b, np.int32)], np.int32(len(kept))) for b in examples.pop("buckets")]
    learnt = _logistic(parts, np.append(ratio, 1), examples.label.to_numpy(), penalty, steps)
    weights = np.zeros(1 << BITS, dtype=np.float32)
    weights[kept] = learnt[:-1] * ratio
    return ToxicityModel(weights, float(learnt[-1]))


def scores(model: ToxicityModel, texts: list[str | None]) -> np.ndarray:
    owner, bucket = _present(texts, model.weights != 0)
    total = np.bincount(owner, model.weights[bucket], len(texts)) + model.bias
    return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, the chance of being toxic) of every document.

    Takes ``doc_id`` (long) and ``text``; other columns are ignored. Whole texts
    are read; null and empty ones get the score of a text without n-grams.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.weights, model.bias))

    def run(frames):
        own = ToxicityModel(*shared.value)
        for frame in frames:
            for ids, texts in pieces(zip(frame.doc_id, frame.text)):
                yield pd.DataFrame({"doc_id": pd.array(ids, dtype="Int64"), "score": scores(own, texts)})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(run, "doc_id long, score double")


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The documents that score below ``threshold``, with the columns of ``docs``.

    Scores are taken while the rows stream by; no text is shuffled.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.weights, model.bias))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        own = ToxicityModel(*shared.value)
        parts = [scores(own, part) for _, part in pieces(enumerate(texts))]
        return pd.Series(np.concatenate(parts) if parts else np.zeros(0))

    return docs.where(score("text") < threshold)
