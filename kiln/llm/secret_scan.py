"""Find credentials in texts: fixed patterns, and a small network for what they miss.

The patterns catch values assigned to telling names, cloud access keys and long
hexadecimal runs. Any other token of 8 or more characters is a candidate if it
has letters and digits or follows a colon or an equals sign: a character
convolutional network reads it with its surroundings. The network
learns from labelled findings; without such labels, the patterns' own findings
in the corpus serve as positive examples, half of them with the telling name
blanked, and the other candidates as unlabelled ones, which may hold secrets.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.operators.sequence import ordered
from kiln.sources.store import stored
from kiln.llm.words import pieces

#: Kind, pattern, group whose length counts, and its least length.
PATTERNS = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 8),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile(r"[0-9a-f]{32,}"), 0, 32),
)
LEARNT = "learnt"
KINDS = tuple(p[0] for p in PATTERNS)
#: The token is the group. It has a letter and a digit, or stands where a value is assigned.
CANDIDATE = re.compile(r"""(?:(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_.=-]*[0-9])(?=[0-9+/_.=-]*[A-Za-z])|(?<![:=])[:=]\x20*["']?(?=[+/_.=-]*[A-Za-z0-9]))"""
                       r"([A-Za-z0-9+/_.=-]{7,}[A-Za-z0-9+/_=-])")
HINT = re.compile("[0-9:=]")
#: Characters before a finding, in all, and of the finding in one view.
BEFORE, WIDTH, SHOWN = 24, 72, 32
_EMBED, _FILTERS, _SPAN = 12, 24, 5
#: Parts of the examples, each scored by a network that learnt from the others.
FOLDS = 3
FOUND = "array<struct<kind: string, start: int, end: int, score: double>>"


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Leftmost non-overlapping matches of each pattern that are long enough."""
    return [(kind, m.start(), m.end()) for kind, pattern, group, least in PATTERNS if kind != "assign" or ":" in text or "=" in text
            for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]


def other_candidates(text: str, spans: list[tuple[str, int, int]]) -> list[tuple[int, int]]:
    """Tokens of at least 8 characters that may be secrets and that no pattern touches."""
    if not HINT.search(text):
        return []
    return [m.span(1) for m in CANDIDATE.finditer(text) if not any(s < m.end() and m.start(1) < e for _, s, e in spans)]


def views(text: str, start: int, end: int) -> list[np.ndarray]:
    """Character codes of a finding and its surroundings; those of the finding itself are marked.

    A long finding gives several views, which overlap by a filter's length:
    each shows one part of it between the text before and after the whole.
    """
    before, found = text[max(0, start - BEFORE):start], []
    for part in range(start, max(start + 1, end - _SPAN + 1), SHOWN - _SPAN + 1):
        part = min(part, max(start, end - SHOWN))
        value = text[part:min(part + SHOWN, end)]
        shown = [min(ord(c), 127) for c in before + value + text[end:end + WIDTH - BEFORE - len(value)]]
        codes, at = np.zeros(WIDTH, dtype=np.uint8), BEFORE - len(before)
        codes[at:at + len(shown)] = shown
        codes[BEFORE:BEFORE + len(value)] += 128
        found.append(codes)
        if part + SHOWN >= end:
            break
    return found


@dataclass
class SecretModel:
    """Embedding, filters and output layer, the calibrated scale, the share of secrets that had a label, and the threshold."""

    layers: list[np.ndarray]
    scale: float = 1.0
    shift: float = 0.0
    labelled: float = 1.0
    threshold: float = 1.1

    def _forward(self, codes: np.ndarray):
        embed, filters, out = self.layers
        columns = np.lib.stride_tricks.sliding_window_view(embed[codes], _SPAN, axis=1)
        columns = columns.transpose(0, 1, 3, 2).reshape(len(codes), WIDTH - _SPAN + 1, -1)
        features = columns @ filters[:-1] + filters[-1]
        peak = features.argmax(axis=1)
        pooled = np.maximum(np.take_along_axis(features, peak[:, None], axis=1)[:, 0], 0)
        return columns, peak, pooled, pooled @ out[:-1] + out[-1]

    def outputs(self, codes: np.ndarray) -> np.ndarray:
        return np.concatenate([self._forward(part)[-1] for part in np.array_split(codes, len(codes) // 512 + 1)])

    def calibrated(self, raw: np.ndarray) -> np.ndarray:
        return np.minimum(1, 1 / (1 + np.exp(-np.clip(raw * self.scale + self.shift, -30, 30))) / self.labelled)

    def scores(self, codes: np.ndarray) -> np.ndarray:
        """Calibrated chance that each view shows a secret."""
        return self.calibrated(self.outputs(codes))


def _untrained(rng: np.random.Generator) -> SecretModel:
    return SecretModel([rng.normal(0, 0.3, (256, _EMBED)), rng.normal(0, 0.15, (_SPAN * _EMBED + 1, _FILTERS)),
                        rng.normal(0, 0.2, _FILTERS + 1)])


def _learn(codes: np.ndarray, labels: np.ndarray, epochs: int, rng: np.random.Generator, start: SecretModel | None = None,
           least: int = 200) -> SecretModel:
    """Fit the layers, from those of ``start`` if given; few examples are gone through more often, for at least ``least`` steps."""
    model = SecretModel([layer.copy() for layer in start.layers]) if start else _untrained(rng)
    batches = max(1, len(labels) // 64)
    weight = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    moments, step = [(np.zeros_like(x), np.zeros_like(x)) for x in model.layers], 0
    for _ in range(max(epochs, -(-least // batches))):
        for batch in np.array_split(rng.permutation(len(labels)), batches):
            columns, peak, pooled, raw = model._forward(codes[batch])
            embed, filters, out = model.layers
            error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[batch]) * weight[batch] / len(batch)
            down = error[:, None] * out[:-1] * (pooled > 0)
            chosen = np.take_along_axis(columns[:, :, :, None].reshape(*columns.shape), peak[:, :, None], axis=1)
            to_filters = np.vstack([np.einsum("nfk,nf->kf", chosen, down), down.sum(axis=0)])
            back = (down[:, :, None] * filters[:-1].T).reshape(len(batch), _FILTERS, _SPAN, _EMBED)
            to_embed, places = np.zeros_like(embed), peak[:, :, None] + np.arange(_SPAN)
            np.add.at(to_embed, np.take_along_axis(codes[batch], places.reshape(len(batch), -1), axis=1).reshape(places.shape), back)
            slopes, step = [to_embed, to_filters, np.append(error @ pooled, error.sum())], step + 1
            for layer, (mean, spread), slope in zip(model.layers, moments, slopes):
                mean += 0.1 * (slope - mean)
                spread += 0.001 * (slope ** 2 - spread)
                layer -= 0.01 * mean / (1 - 0.9 ** step) / (np.sqrt(spread / (1 - 0.999 ** step)) + 1e-8)
    return model


def train(codes: np.ndarray, labels: np.ndarray, recall: float = 0.95, epochs: int = 12, seed: int = 1,
          unlabelled: bool = False) -> SecretModel:
    """Fit the network on labelled findings.

    Scores are calibrated by cross-validation, on examples that the network has not learnt from. The
    threshold is an even chance, or lower if it takes that to find ``recall`` of
    the secrets among them. With ``unlabelled``, label 0 only means that nobody
    called the example a secret; scores are then divided by the mean score of known secrets.
    Nothing can be learnt without an example of each class; then no finding will pass.
    """
    rng = np.random.Generator(np.random.PCG64(seed))
    least = int(np.bincount(labels, minlength=2).min())
    if not least:
        return _untrained(rng)
    part = np.zeros(len(labels), dtype=int)
    for label in (0, 1):
        own = rng.permutation(np.flatnonzero(labels == label))
        part[own] = np.arange(len(own)) % min(FOLDS, least)
    raw = np.zeros(len(labels))
    for fold in np.unique(part):
        held = part == fold
        learnt = ~held if least > 1 else held  # A class with a single example can't be held back.
        raw[held] = _learn(codes[learnt], labels[learnt], epochs, rng).outputs(codes[held])
    model = _learn(codes, labels, epochs, rng)
    return _calibrate(model, raw, labels, np.ones(len(labels)), recall, unlabelled)


def _calibrate(model: SecretModel, raw: np.ndarray, labels: np.ndarray, counts: np.ndarray, recall: float, unlabelled: bool) -> SecretModel:
    """Set scale and threshold by held-out outputs, each of which stands for ``counts`` examples."""
    mean = lambda values, of=slice(None): float(np.average(values[of], weights=counts[of]))
    secret = labels == 1
    for _ in range(300):  # A logistic regression on the network's output.
        error = model.calibrated(raw) - labels
        model.scale -= 0.5 * mean(error * raw) / (1 + mean(raw ** 2))
        model.shift -= 0.5 * mean(error)
    if unlabelled:
        model.labelled = mean(model.calibrated(raw), secret)
    order = np.argsort(raw[secret] * np.sign(model.scale), kind="stable")
    upto = np.cumsum(counts[secret][order])
    lowest = raw[secret][order][np.searchsorted(upto, int((1 - recall) * upto[-1]), side="right")]
    model.threshold = min(0.5, float(model.calibrated(lowest)))
    return model


def _text_examples(text: str):
    """Findings of the patterns as secrets, other candidates as unlabelled."""
    spans = pattern_spans(text)
    for kind, start, end in spans:
        value = PATTERNS[0][1].match(text, start).start(2) if kind == "assign" else start
        blank = text[:start] + "x" * (value - start) + text[value:] if (start + len(text)) % 2 else text
        yield from ((1, codes.tobytes()) for codes in views(blank, value, end))
    for start, end in other_candidates(text, spans):
        yield from ((0, codes.tobytes()) for codes in views(text, start, end))


def _examples(frames):
    """Map task: the examples of each batch of texts, once each."""
    for frame in frames:
        rows = {example for text in frame.text for example in _text_examples(text)}
        yield pd.DataFrame(list(rows), columns=["label", "codes"])


def _distinct_examples(docs: DataFrame) -> DataFrame:
    return docs.where("text is not null").select("text").mapInPandas(_examples, "label int, codes binary").distinct()


def _arrays(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(rows.codes), np.uint8).reshape(-1, WIDTH), rows.label.to_numpy()


def _dealt(found: DataFrame, parts: int, size: int, folds: int) -> DataFrame:
    """Deal all examples to ``parts`` that a task can learn from, the same however they are partitioned.

    A part gets about ``size`` examples of each class or all there are, so those of a
    rare class belong to several parts; ``copy`` is 0 in the first of them.
    """
    ranked = ordered(found.withColumn("_place", F.xxhash64("codes")), ["label"], ["_place", "codes"], "_place", pos="_rank", n="_total")
    first = F.floor((F.col("_rank") - 1) * parts / F.col("_total"))
    copies = F.greatest(F.lit(1), F.least(F.lit(parts), F.floor(F.lit(parts * size) / F.col("_total"))))
    return ranked.select("label", "codes", ((F.col("_rank") - 1) % folds).cast("int").alias("fold"), first.alias("_first"),
                         F.explode(F.sequence(F.lit(0).cast("long"), copies - 1)).alias("copy")).select(
        ((F.col("_first") + F.col("copy")) % parts).cast("int").alias("part"), "copy", "fold", "label", "codes")


def _train_in_parts(dealt: DataFrame, folds: int, recall: float = 0.95, epochs: int = 12, seed: int = 1, rounds: int = 4) -> SecretModel:
    """As :func:`train` without labels, for more examples than one task should hold.

    In every round, each part goes on with the same networks; the means of their weights
    begin the next round. The last network learns from all examples, each other one from all folds but its own,
    unless there is only one, since a class with a single example can't be held back.
    """
    rng = np.random.Generator(np.random.PCG64(seed))
    networks = [_untrained(rng) for _ in range(folds + 1)]
    for turn in range(rounds):

        def learn(key, rows):
            rows = rows.sort_values(["label", "codes"])
            codes, labels = _arrays(rows)
            learnt = []
            for n, network in enumerate(networks):
                own, order = (rows.fold.to_numpy() != n) | (folds == 1), np.random.Generator(np.random.PCG64([seed, turn, int(key[0]), n]))
                learnt.append(_learn(codes[own], labels[own], -(-epochs // rounds), order, network, -(-200 // rounds)))
            return pd.DataFrame({"network": range(len(learnt)), "weights": [np.concatenate([x.ravel() for x in m.layers]) for m in learnt]})

        means = dealt.groupBy("part").applyInPandas(learn, "network int, weights array<double>").select(
            "network", F.posexplode("weights")).groupBy("network", "pos").agg(F.avg("col").alias("mean")).toPandas()
        cuts = np.cumsum([layer.size for layer in networks[0].layers])[:-1]
        networks = [SecretModel([x.reshape(layer.shape) for x, layer in zip(np.split(own["mean"].to_numpy(), cuts), networks[0].layers)])
                    for _, own in means.sort_values(["network", "pos"]).groupby("network")]

    def held_out(frames):
        for rows in frames:
            codes, labels = _arrays(rows)
            raw = np.zeros(len(rows))
            for fold in rows.fold.unique():
                own = (rows.fold == fold).to_numpy()
                raw[own] = networks[fold].outputs(codes[own])
            yield pd.DataFrame({"label": labels, "raw": raw.round(2)})

    # Equal outputs are counted, so their number doesn't grow with the examples.
    held = dealt.where("copy = 0").select("fold", "label", "codes").mapInPandas(held_out, "label int, raw double").groupBy("label", "raw").count().toPandas()
    held = held.sort_values(["label", "raw"])
    return _calibrate(networks[-1], held.raw.to_numpy(), held.label.to_numpy(), held["count"].to_numpy(), recall, True)


def fit(docs: DataFrame, findings: DataFrame | None = None, part_size: int = 5_000, **options) -> SecretModel:
    """Train on labelled findings (``text``, ``start``, ``end``, ``label`` 0 or 1) or, without
    them, on all that the patterns find in the documents and all other candidates.

    With more than ``part_size`` distinct examples of a class, several tasks learn together.
    """
    if findings is None:
        rows = stored(_distinct_examples(docs), "secret_examples")
        totals = [r["count"] for r in rows.groupBy("label").count().collect()]
        parts = -(-max(totals, default=0) // part_size)
        if len(totals) < 2:  # One class alone teaches nothing.
            rows = rows.limit(0)
        elif parts > 1:
            folds = min(FOLDS, *totals)
            return _train_in_parts(stored(_dealt(rows, parts, part_size, folds), "secret_parts"), folds, **options)
    else:
        rows = findings.select("text", "start", "end", "label").mapInPandas(lambda frames: (pd.DataFrame(
            [(codes.tobytes(), label) for t, s, e, label in f.itertuples(index=False) for codes in views(t, s, e)],
            columns=["codes", "label"]) for f in frames), "codes binary, label int")
    codes, labels = _arrays(rows.toPandas().sort_values(["label", "codes"]))
    return train(codes, labels, unlabelled=findings is None, **options)


def _scanner(docs: DataFrame, model: SecretModel) -> Callable:
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scan(texts: list[str]) -> list[list[tuple[str, int, int, float]]]:
        """All spans of each text, in order of start and kind."""
        own, found, asked = shared.value, [], []
        for i, text in enumerate(texts):
            spans = pattern_spans(text)
            found.append([(*span, 1.0) for span in spans])
            asked += [(i, s, e) for s, e in other_candidates(text, spans)]
        if asked:
            shown = [views(texts[i], s, e) for i, s, e in asked]
            firsts = np.cumsum([0] + [len(own_views) for own_views in shown[:-1]])
            # A finding is as suspicious as its most suspicious part.
            best = np.maximum.reduceat(own.scores(np.concatenate(shown)), firsts)
            for (i, s, e), score in zip(asked, best):
                if score >= own.threshold:
                    found[i].append((LEARNT, s, e, float(score)))
        order = {kind: n for n, kind in enumerate((*KINDS, LEARNT))}
        return [sorted(spans, key=lambda s: (s[1], order[s[0]])) for spans in found]

    return scan


def find_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """``doc_id`` and ``findings`` of every document, ordered by start and kind.

    Takes ``doc_id`` (long) and ``text``; other columns are ignored. Positions
    count code points, ends are exclusive. A null text has no findings.
    """
    scan = _scanner(docs, model)

    def run(frames):
        for frame in frames:
            for ids, texts in pieces(zip(frame.doc_id, frame.text)):
                found = [[dict(zip(("kind", "start", "end", "score"), s)) for s in spans] for spans in scan([t or "" for t in texts])]
                yield pd.DataFrame({"doc_id": pd.array(ids, dtype="Int64"), "findings": found})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(run, f"doc_id long, findings {FOUND}")


def spans_text(findings: Column) -> Column:
    """Findings as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")


def redact(docs: DataFrame, model: SecretModel, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every finding in ``text`` replaced by ``mark``; other columns stay as they are."""
    scan = _scanner(docs, model)

    @F.pandas_udf("string")
    def cleaned(texts: pd.Series) -> pd.Series:
        out = []
        for _, part in pieces(enumerate(texts)):
            for text, spans in zip(part, scan([t or "" for t in part])):
                kept, at = [], 0
                for _, start, end, _ in spans:
                    if end > at:
                        kept += [text[at:start], mark] if start >= at else []
                        at = end
                out.append(text if not spans else "".join(kept) + text[at:])
        return pd.Series(out, dtype=object)

    return docs.withColumn("text", cleaned("text"))
