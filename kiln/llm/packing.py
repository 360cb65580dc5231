"""Pack tokenised documents into training windows of fixed length.

Documents are placed online, one after the other, into the window whose new
fill level keeps the sum of squared counts of partly filled windows smallest.
That rule needs one number per fill level and keeps many different gaps open,
so later documents tend to find one that they fill exactly. Documents longer
than a window are cut, and when a task ends, its emptiest windows are cut up to
fill the others, which leaves one partly filled window per task.
"""

from __future__ import annotations

import os
import re
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.llm.words import pieces

PIECE = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary"
#: Partly filled windows that a task keeps open at most, to bound its memory; beyond, the fullest half is filled up.
OPEN_WINDOWS = 4096


class Tokeniser:
    """Token ids of texts by a vocabulary that drops white space, folds case and never joins across white space.

    Each distinct run between spaces is therefore encoded once and remembered,
    which is several times faster than encoding whole texts. A worker keeps its
    memory from task to task.
    """

    _REMEMBERED = 1_500_000
    _LONGEST = 40

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._encode = Tokenizer.from_file(path).encode_batch_fast
        self._forget()

    def _forget(self) -> None:
        self._known, self._ids, self._ends = {}, array("I"), array("q", [0])

    def _learn(self, runs: Iterable[bytes]) -> None:
        new = [r for r in dict.fromkeys(runs) if r not in self._known]
        for encoded in self._encode([r.decode("utf-8") for r in new], add_special_tokens=False):
            self._ids.extend(encoded.ids)
            self._ends.append(len(self._ids))
        self._known.update(zip(new, range(len(self._known), len(self._known) + len(new))))

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        if len(self._known) > self._REMEMBERED:
            self._forget()
        # A full stop or comma after a letter is a token of its own; apart, the word is known from elsewhere.
        split = [re.sub(rb"([a-z])([.,])(?=\s)", rb"\1 \2", t.encode("utf-8").lower()).split() for t in texts]
        whole = {i for i, (t, runs) in enumerate(zip(texts, split)) if "<|" in t or max(map(len, runs), default=0) > self._LONGEST}
        runs = [r for i, part in enumerate(split) if i not in whole for r in part]
        self._learn(runs)
        rows = np.fromiter(map(self._known.__getitem__, runs), np.int64, len(runs))
        ends, known = np.frombuffer(self._ends, np.int64), np.frombuffer(self._ids, np.uint32)
        begins, sizes = ends[rows], ends[rows + 1] - ends[rows]
        after = np.cumsum(sizes)
        ids = known[np.arange(sizes.sum()) + np.repeat(begins - after + sizes, sizes)]
        del ends, known
        counts = np.cumsum([0 if i in whole else len(part) for i, part in enumerate(split)])
        cuts = np.concatenate(([0], after))[counts]
        result = np.split(ids, cuts[:-1])
        # Names of special tokens depend on case, and very long runs aren't worth remembering.
        for i in whole:
            result[i] = np.array(self._encode([texts[i]], add_special_tokens=False)[0].ids, dtype=np.uint32)
        return result


@cache
def tokeniser(path: str) -> Tokeniser:
    return Tokeniser(path)


class Packer:
    """Windows of ``size`` tokens. A piece is (document, start, token bytes, document's tokens)."""

    def __init__(self, size: int):
        self.size = size
        self.windows: dict[int, list[list[tuple]]] = defaultdict(list)
        self.counts = np.zeros(size + 1, dtype=np.int64)
        # Change of the sum of squares when a window leaves a level, or arrives there. Level 0 is a new window.
        self.leave = np.full(size + 1, 1 << 40)
        self.leave[0] = 0
        self.arrive = np.ones(size + 1, dtype=np.int64)
        self.arrive[size] = 0

    def _count(self, level: int, change: int) -> None:
        if 0 < level < self.size:
            n = self.counts[level] = self.counts[level] + change
            self.leave[level] = 1 - 2 * n if n else 1 << 40
            self.arrive[level] = 1 + 2 * n

    def add(self, piece: tuple) -> list[tuple] | None:
        """Place a piece of at most ``size`` tokens; returns its window if that is now full."""
        n = len(piece[2]) // 4
        cost = self.leave[:self.size - n + 1] + self.arrive[n:]
        level = len(cost) - 1 - int(np.argmin(cost[::-1]))
        window = self.windows[level].pop() if level else []
        window.append(piece)
        self._count(level, -1)
        if level + n == self.size:
            return window
        self.windows[level + n].append(window)
        self._count(level + n, 1)
        return None

    def close(self, keep: int = 0) -> Iterator[list[tuple]]:
        """Cut up the emptiest windows to fill the fullest, until ``keep`` windows are left open."""
        left = [(self.size - level, w) for level in sorted(self.windows, reverse=True) for w in self.windows[level]]
        self.__init__(self.size)
        first, last = 0, len(left) - 1
        while last - first >= keep:
            gap, window = left[first]
            while gap and first < last:
                doc, start, ids, total = left[last][1].pop()
                taken = ids[:4 * gap]
                window.append((doc, start, taken, total))
                gap -= len(taken) // 4
                if len(ids) > len(taken):
                    left[last][1].append((doc, start + len(taken) // 4, ids[len(taken):], total))
                elif not left[last][1]:
                    last -= 1
            yield window
            first += 1
        for _, window in left[first:last + 1]:
            level = sum(len(piece[2]) for piece in window) // 4
            self.windows[level].append(window)
            self._count(level, 1)


def _pack(path: str, size: int, end_id: int):
    def run(frames):
        from pyspark import TaskContext

        encode, packer = tokeniser(path), Packer(size)
        sequence, rows, held = TaskContext.get().partitionId() << 33, [], 0

        def emit(window):
            nonlocal sequence, held
            offset = 0
            for doc, start, ids, total in window:
                rows.append((doc, start, len(ids) // 4, total, sequence, offset, ids))
                offset += len(ids) // 4
            sequence, held = sequence + 1, held + offset

        def frame():
            nonlocal rows, held
            out = pd.DataFrame(rows, columns=[c.split()[0] for c in PIECE.split(", ")]).astype({"doc_id": "Int64"})
            rows, held = [], 0
            return out

        for frame_ in frames:
            for names, texts in pieces(((None if pd.isna(i) else int(i), t or "") for i, t in zip(frame_.doc_id, frame_.text))):
                for name, ids in zip(names, encode(texts)):
                    data = np.append(ids, np.uint32(end_id)).astype("<u4").tobytes()
                    for start in range(0, len(data), 4 * size):
                        if full := packer.add((name, start // 4, data[start:start + 4 * size], len(data) // 4)):
                            emit(full)
                if packer.counts.sum() > OPEN_WINDOWS:
                    for window in packer.close(OPEN_WINDOWS // 2):
                        emit(window)
                if held > 1 << 20:
                    yield frame()
        for window in packer.close():
            emit(window)
        if rows:
            yield frame()

    return run


def pack_documents(docs: DataFrame, tokenizer: str, size: int = 4096, end_id: int = 2) -> DataFrame:
    """Token ids of all documents, dealt into sequences of at most ``size``.

    Takes ``doc_id`` (long) and ``text``; other columns are ignored.
    ``tokenizer`` is the path of a vocabulary file of the tokenizers library
    that every executor can read, one that drops white space and folds case. A document's
    ids end with ``end_id``; a null text has no others. Returns one row per
    piece: ``doc_id``, ``start`` (ids of the document before the piece),
    ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` within the sequence
    and ``token_ids`` (32-bit little-endian). Each row of the input is packed by
    itself, whether or not its id repeats or is null.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(_pack(tokenizer, size, end_id), PIECE)
