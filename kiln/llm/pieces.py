"""SentencePiece encoding of merge-type (BPE) models, and decoding.

Merging always joins the best pair of neighbours in the whole text. The same result is
found from left to right: take the longest vocabulary piece that starts at a position,
keep it if merging leaves the border to the piece before it alone, else try the next
shorter one, and step back where none is left. See van Antwerpen and Neubeck (2024),
"So many tokens, so little time", for why pairs of neighbours decide.
"""

from __future__ import annotations

import math
import re
from array import array
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

_SPACE = "▁"
#: Ways to cut a text, finest first: into runs of letters and of other signs, into words, not at all.
_WORDS = [re.compile(w) for w in (rf"{_SPACE}*(?:[^\W\d_²³¹]+|(?:[^\w{_SPACE}]+|[\d_²³¹]+)+)|{_SPACE}+",
                                  rf"{_SPACE}*[^{_SPACE}]+|{_SPACE}+", r"(?s:.+)")]
_REMEMBERED = 64


class PieceEncoder:
    """Encodes texts with the vocabulary and merge order of a SentencePiece BPE model."""

    def __init__(self, model_file: str):
        model = SentencePieceProcessor(model_file=model_file)
        self.model, ids = model, range(model.get_piece_size())
        reserved = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_byte(i)
        self._ids = {model.id_to_piece(i): i for i in ids if not reserved(i)}
        self._scores = {piece: model.get_score(i) for piece, i in self._ids.items()}
        self._bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)] if any(map(model.is_byte, ids)) else None
        self._shorter = {p: next((n for n in range(len(p) - 1, 0, -1) if p[:n] in self._ids), 0) for p in self._ids}
        self._most = max(map(len, self._ids))
        self._pieces = ahocorasick.Automaton()
        for piece in self._ids:
            self._pieces.add_word(piece, len(piece))
        self._pieces.make_automaton()
        # Parts of a text can be encoded one by one if no piece reaches over a border between them.
        self._words = next(w for w in _WORDS if all(map(w.fullmatch, self._ids)))
        self._history = lru_cache(None)(self.merge)
        self._after = lru_cache(1 << 18)(self._candidates)
        self._known = lru_cache(1 << 19)(self._encode_word)

    def merge(self, text: str) -> list[tuple[float, str, str]] | None:
        """How merging turns ``text`` into one piece: the score of every merge in turn, with the first and
        the last part after it. None if more than one part is left.

        A merge joins the pair with the best score, the first of equal ones.
        """
        parts, steps = list(text), [(0.0, text[0], text[-1])]
        while len(parts) > 1:
            pairs = [(-self._scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self._scores]
            if not pairs:
                return None
            score, i = min(pairs)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            steps.append((-score, parts[0], parts[-1]))
        return steps

    def _stays_apart(self, left: str, right: str) -> bool:
        """Whether merging ``left + right`` gives these two pieces.

        Replays the merges of both in the order of their scores and looks whether the parts at
        the border would ever join before the next merge on either side.
        """
        before, after = self._history(left), self._history(right)
        if before is None or after is None:
            return False
        i = j = 0
        while True:
            next_left = before[i + 1][0] if i + 1 < len(before) else -math.inf
            next_right = after[j + 1][0] if j + 1 < len(after) else -math.inf
            across = self._scores.get(before[i][2] + after[j][1])
            if across is not None and across > next_left and across >= next_right:
                return False
            if next_left == next_right == -math.inf:
                return True
            if next_left >= next_right:
                i += 1
            else:
                j += 1

    def _candidates(self, last: str, longest: str) -> tuple[str, ...]:
        """The pieces that start ``longest`` and can follow ``last``, longest first."""
        found, size = [], len(longest)
        while size:
            piece = longest[:size]
            if self._stays_apart(last, piece) if last else self._history(piece):
                found.append(piece)
            size = self._shorter.get(piece, 0)
        return tuple(found)

    def split(self, word: str) -> list[str]:
        """The pieces that merging makes of ``word``; characters that no piece holds stay alone."""
        matches, most, after, length = self._pieces.iter_long, self._most, self._after, len(word)
        parts, at, last, failed = [], 0, "", None
        while at < length:
            for end, size in matches(word[at:at + most]):
                longest = word[at:at + size] if size == end + 1 else word[at]
                break
            else:
                longest = word[at]
            for piece in after(last, longest):
                end = at + len(piece)
                if failed is None or not failed[end >> 3] >> (end & 7) & 1:
                    parts.append(piece)
                    last, at = piece, end
                    break
            else:
                # No piece goes on from here: mark this position and replace the piece before it.
                if failed is None:
                    failed = bytearray(length // 8 + 1)
                failed[at >> 3] |= 1 << (at & 7)
                at -= len(parts.pop())
                last = parts[-1] if parts else ""
        return parts

    def _encode_word(self, word: str) -> tuple[int, ...]:
        pieces = self.split(word)
        try:
            return tuple([self._ids[p] for p in pieces])
        except KeyError:
            return tuple(i for p in pieces for i in ([self._ids[p]] if p in self._ids else self._unknown(p)))

    def _unknown(self, character: str) -> list[int]:
        return [self._bytes[b] for b in character.encode("utf-8")] if self._bytes else [self.model.unk_id()]

    def encode(self, text: str) -> list[int]:
        """Ids of a text's pieces, without start or end ids."""
        words = self._words.findall(self.model.normalize(text))
        if words and len(max(words, key=len)) > _REMEMBERED:
            return [i for w in words for i in (self._known if len(w) <= _REMEMBERED else self._encode_word)(w)]
        return list(chain.from_iterable(map(self._known, words)))


@lru_cache(2)
def _encoder(model_file: str) -> PieceEncoder:
    return PieceEncoder(model_file)


@lru_cache(2)
def _decoder(model_file: str) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=model_file)


def encode_documents(docs: DataFrame, model_file: str, text: str = "text", output: str = "piece_ids", decoded: str | None = None) -> DataFrame:
    """Add the ids of every whole text's pieces, ended by the model's end id, as an array column.

    ``model_file`` is a SentencePiece model of type BPE that every machine can read. A null text
    counts as empty and gets the end id alone. With ``decoded``, a column of that name holds the
    text that the ids decode to, which shows what a model would be trained on. Columns already
    named so are replaced; all others, repeated rows included, stay as they are.
    """
    @F.arrow_udf("ids array<int>, decoded string")
    def encoded(texts: pa.Array) -> pa.Array:
        encoder = _encoder(model_file)
        end, flat, starts, back = encoder.model.eos_id(), array("i"), array("i", [0]), []
        for text in texts:
            ids = [*encoder.encode(text.as_py() or ""), end]
            flat.extend(ids)
            starts.append(len(flat))
            back.append(encoder.model.decode(ids) if decoded else None)
        ids = pa.ListArray.from_arrays(pa.array(np.frombuffer(starts, np.int32)), pa.array(np.frombuffer(flat, np.int32)))
        return pa.StructArray.from_arrays([ids, pa.array(back, pa.string())], names=["ids", "decoded"])

    # Marked so that Spark doesn't encode again for every later use of the columns.
    parts = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c not in (output, decoded) or c == text],
                        encoded.asNondeterministic()(F.col(text)).alias("encoded pieces"))
    parts = parts.withColumn(output, F.col("encoded pieces.ids"))
    return (parts.withColumn(decoded, F.col("encoded pieces.decoded")) if decoded else parts).drop("encoded pieces")


def decode_documents(docs: DataFrame, model_file: str, ids: str = "piece_ids", output: str = "decoded") -> DataFrame:
    """Add the text that a column of piece ids stands for. Null ids give a null text, no ids an empty one."""
    @F.arrow_udf("string")
    def texts(column: pa.Array) -> pa.Array:
        model = _decoder(model_file)
        return pa.array((model.decode(i.values.to_pylist()) if i.is_valid else None for i in column), pa.string())

    return docs.withColumn(output, texts(F.col(ids)))
